WITH RECURSIVE
$opened_messages
SELECT msg_offset, received_at,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN octet_length(msg_value) <= 5 THEN 'no_body'
        WHEN NOT is_decodable THEN 'undecodable'
        WHEN transaction_id = '' THEN 'empty_id'
        WHEN transaction_timestamp IS NULL THEN 'unreadable_time'
        WHEN NOT isfinite(transaction_amount) THEN 'non_finite_amount'
    END AS reason,
    msg_key, msg_value
FROM opened
WHERE reason IS NOT NULL
