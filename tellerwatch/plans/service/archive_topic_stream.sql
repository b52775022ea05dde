WITH RECURSIVE
$opened_messages,
$accepted_messages
SELECT transaction_id, $detail_fields FROM accepted
UNION ALL
SELECT transaction_id, $detail_fields FROM txn_archive ANTI JOIN accepted USING (transaction_id)
