WITH RECURSIVE
$opened_messages
SELECT msg_offset, transaction_id, $detail_fields, (transaction_status = 'failed')::INTEGER AS is_failed_transaction
FROM opened
WHERE is_decodable
