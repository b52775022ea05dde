WITH quotients AS (
    SELECT updated_at,
        unnest(['count', 'percent', 'currency', 'duration']) AS kind,
        unnest([total_transactions_count, fraud_transactions_count, total_fraud_amount, total_detection_time])
            AS numerator,
        unnest([1, total_transactions_count, fraud_transactions_count, fraud_transactions_count]) AS denominator
    FROM metrics_log
),
$labelled_quotients
SELECT updated_at,
    max(label) FILTER (kind = 'count') AS total_label,
    max(label) FILTER (kind = 'percent') AS fraud_pct_label,
    max(label) FILTER (kind = 'currency') AS fraud_amount_label,
    max(label) FILTER (kind = 'duration') AS detection_label,
    strftime(updated_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time_label
FROM labelled
GROUP BY updated_at
