WITH banded AS (
    SELECT transaction_status,
        CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS amount,
        CASE
            WHEN amount IS NULL THEN 'unusable'
            WHEN amount BETWEEN 10 AND 5000 THEN 'normal'
            WHEN amount BETWEEN 5001 AND 10000 THEN 'high'
            ELSE 'out_of_range'
        END AS band
    FROM txn_feed
)
SELECT band, count(*) AS transactions, 100 * count(*) / (SELECT count(*) FROM txn_feed) AS share_pct,
    count(*) FILTER (transaction_status = 'failed') AS failed,
    fsum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM banded
GROUP BY band
