WITH $whole_feed,
$scored_members,
judged AS (
    SELECT feed_seq, (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, sum(prediction) AS frauds,
        max(prediction) FILTER (epoch(window_start) % 60 = 0) AS tumbling
    FROM scored
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, count(*) AS transactions, count(*) FILTER (tumbling = 1) AS fraud_tumbling,
    count(*) FILTER (frauds > 0) AS fraud_sliding, count(*) FILTER (frauds = 1) AS split_verdicts,
    if(fraud_tumbling > 0, 100 * (fraud_sliding - fraud_tumbling) / fraud_tumbling, 0) AS extra_alert_pct
FROM judged
GROUP BY event_date
