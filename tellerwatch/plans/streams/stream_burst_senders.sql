WITH RECURSIVE
$opened_messages,
minutes AS (
    SELECT sender_account, to_timestamp(floor(epoch_us(transaction_timestamp) / 60e6) * 60) AS minute_start,
        count(DISTINCT transaction_id) AS ids
    FROM opened
    WHERE transaction_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT sender_account, count(*) AS burst_minutes, max(ids) AS peak_transactions,
    min(minute_start) AS first_burst_minute, max(minute_start) AS last_burst_minute
FROM minutes
WHERE ids >= 3
GROUP BY ALL
