WITH $whole_feed,
$sliding_windows
SELECT feed_seq, transaction_id, sender_account, window_start, $features
FROM featured
WHERE transaction_id IS NOT NULL AND epoch(window_start) % 60 = 0
