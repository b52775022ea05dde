WITH $whole_feed,
$scored_members
SELECT txn.feed_seq, scored.feed_seq AS member_seq, window_start, transaction_id, txn.transaction_amount,
    (txn.transaction_status IS NOT DISTINCT FROM 'failed')::INTEGER AS is_failed_transaction, prediction
FROM txn_feed AS txn JOIN scored USING (transaction_id)
