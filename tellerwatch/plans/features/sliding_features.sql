WITH $whole_feed,
$sliding_windows
SELECT feed_seq, window_start, transaction_id, sender_account, $features
FROM featured
WHERE transaction_id IS NOT NULL
