WITH $whole_feed,
$scored_members,
norms AS (
    SELECT model_version,
        [sqrt(c0_count ^ 2 + c0_amount ^ 2 + c0_failed ^ 2), sqrt(c1_count ^ 2 + c1_amount ^ 2 + c1_failed ^ 2)] AS norm
    FROM saved_models
),
traffic AS (
    SELECT model_version, prediction AS cluster, count(*) AS n, avg(window_total_amount) AS mean_amount
    FROM by_model
    WHERE transaction_id IS NOT NULL AND epoch(window_start) % 60 = 0
    GROUP BY ALL
)
SELECT model_version, cluster, norm[cluster + 1] AS centre_norm,
    cluster = (norm[2] >= norm[1])::INTEGER AS is_fraud_cluster, coalesce(n, 0) AS points, mean_amount
FROM (SELECT *, unnest([0, 1]) AS cluster FROM norms) LEFT JOIN traffic USING (model_version, cluster)
