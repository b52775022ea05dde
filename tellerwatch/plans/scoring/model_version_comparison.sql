WITH $whole_feed,
$scored_members,
flags AS (
    SELECT model_version, transaction_id, bool_or(in_heavy_cluster) AS older,
        first_value(older) OVER (PARTITION BY transaction_id ORDER BY model_version DESC) AS newest
    FROM by_model
    WHERE transaction_id IS NOT NULL
    GROUP BY model_version, transaction_id
)
SELECT model_version,
    count(*) FILTER (older AND newest) AS both_flag,
    count(*) FILTER (older AND NOT newest) AS only_older,
    count(*) FILTER (newest AND NOT older) AS only_newest,
    count(*) FILTER (NOT older AND NOT newest) AS neither,
    coalesce(100 * avg((older = newest)::INTEGER), 0) AS agreement_pct
FROM saved_models LEFT JOIN flags USING (model_version)
WHERE model_version < (SELECT max(model_version) FROM saved_models)
GROUP BY model_version
