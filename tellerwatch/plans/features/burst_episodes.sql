WITH gaps AS (
    SELECT *, epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER (
        PARTITION BY sender_account ORDER BY transaction_timestamp
    ) AS gap
    FROM txn_feed
    WHERE sender_account IS NOT NULL AND transaction_timestamp IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 60000000) OVER (PARTITION BY sender_account ORDER BY transaction_timestamp) AS episode
    FROM gaps
)
SELECT sender_account, min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
    count(*) AS transactions, fsum($finite_amount) AS total_amount,
    count(*) FILTER (transaction_status = 'failed') AS failed, count(DISTINCT receiver_account) AS receivers
FROM numbered
GROUP BY sender_account, episode
HAVING count(*) >= 3
