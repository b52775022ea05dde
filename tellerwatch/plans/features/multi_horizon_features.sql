SELECT window_seconds, sender_account,
    to_timestamp((floor(epoch_us(transaction_timestamp) / (window_seconds * 5e5)) - back) * window_seconds / 2)
        AS window_start,
    count(*) AS window_transactions_count,
    fsum($finite_amount) AS window_total_amount,
    count(*) FILTER (transaction_status = 'failed') AS window_failed_transactions
FROM txn_feed, (VALUES (60), (3600), (86400)) AS horizons(window_seconds), (VALUES (0), (1)) AS shifts(back)
WHERE transaction_timestamp IS NOT NULL
GROUP BY ALL
