WITH timed AS (
    SELECT feed_seq,
        max(epoch_us(transaction_timestamp)) OVER (ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - epoch_us(transaction_timestamp) AS lateness
    FROM txn_feed
    WHERE transaction_timestamp IS NOT NULL
)
SELECT allowance_seconds, count(*) FILTER (lateness > allowance_seconds * 1000000::BIGINT) AS late_rows,
    count(feed_seq) AS timed_rows, if(timed_rows > 0, 100 * late_rows / timed_rows, 0) AS late_pct
FROM (VALUES (10), (60), (600), (3600), (86400)) AS allowances(allowance_seconds) LEFT JOIN timed ON true
GROUP BY allowance_seconds
