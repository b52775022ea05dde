WITH $whole_feed,
$sliding_windows
SELECT feed_seq, transaction_id,
    coalesce(window_transactions_count / nullif(stddev_samp(window_transactions_count) OVER (), 0), 0) AS scaled_count,
    coalesce(window_total_amount / nullif(stddev_samp(window_total_amount) OVER (), 0), 0) AS scaled_amount,
    coalesce(window_failed_transactions / nullif(stddev_samp(window_failed_transactions) OVER (), 0), 0)
        AS scaled_failed
FROM featured
WHERE transaction_id IS NOT NULL AND epoch(window_start) % 60 = 0
