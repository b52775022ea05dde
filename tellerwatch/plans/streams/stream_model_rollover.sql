WITH $whole_feed,
$scored_members,
verdicts AS (
    SELECT sender_account, coalesce(deployed_at <= window_start, false) AS in_service,
        CASE WHEN in_service THEN model_version END AS version, in_service AND in_heavy_cluster AS is_fraud
    FROM (FROM by_model UNION ALL BY NAME FROM featured)
    QUALIFY row_number() OVER (
        PARTITION BY sender_account, window_start ORDER BY in_service DESC, deployed_at DESC, model_version DESC
    ) = 1
)
SELECT version AS model_version, count(*) AS windows_seen, count(*) FILTER (is_fraud) AS fraud_windows,
    count(DISTINCT sender_account) FILTER (is_fraud) AS fraud_senders
FROM verdicts
GROUP BY ALL
