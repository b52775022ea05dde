WITH $trailing_minute
SELECT feed_seq, transaction_id, sender_account, trailing_count, trailing_amount, trailing_count >= 3 AS is_burst
FROM velocity
