WITH $marked_archive,
grouped AS (
    SELECT *, $type_group AS kind, coalesce(strftime(transaction_timestamp AT TIME ZONE 'UTC', '%H'), 'unknown') AS hour
    FROM marked
)
SELECT coalesce(kind, 'all') AS type_group, coalesce(hour, 'all') AS hour_group, count(*) AS transactions,
    count(*) FILTER (is_alerted) AS fraud_transactions, 100 * fraud_transactions / transactions AS fraud_pct,
    coalesce(avg(coalesce(transaction_amount, 0)) FILTER (NOT is_alerted), 0) AS avg_normal_amount,
    coalesce(avg(coalesce(transaction_amount, 0)) FILTER (is_alerted), 0) AS avg_fraud_amount
FROM grouped
GROUP BY CUBE (kind, hour)
HAVING transactions > 0
