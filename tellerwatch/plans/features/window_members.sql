WITH $whole_feed,
$sliding_windows
SELECT sender_account, window_start, window_start + INTERVAL 60 SECONDS AS window_end, $features,
    coalesce(list(transaction_id ORDER BY transaction_id) FILTER (transaction_id IS NOT NULL), []) AS transactions_ids
FROM featured
GROUP BY ALL
