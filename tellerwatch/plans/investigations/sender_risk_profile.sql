WITH $marked_archive,
counted AS (
    SELECT *, count(transaction_timestamp)
        OVER (PARTITION BY sender_account, floor(epoch_us(transaction_timestamp) / 60e6))
        AS in_minute
    FROM marked
    WHERE sender_account IS NOT NULL
)
SELECT sender_account, count(*) AS transactions, count(*) FILTER (transaction_status = 'failed') AS failed,
    count(*) FILTER (is_alerted) AS alerted, 100 * alerted / transactions AS alerted_pct,
    coalesce(sum(transaction_amount), 0) AS total_amount,
    coalesce(sum(transaction_amount) FILTER (is_alerted), 0) AS alerted_amount,
    count(DISTINCT receiver_account) AS receivers, max(in_minute) AS peak_minute_count
FROM counted
GROUP BY sender_account
