-- Per id, the last message that the archive accepts, in the archive's types.
accepted AS (
    SELECT msg_offset, received_at, transaction_id,
        date_trunc('millisecond', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS transaction_timestamp,
        cents AS transaction_amount, sender_account, receiver_account, transaction_type, transaction_status
    FROM (SELECT *, try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)) AS cents FROM opened)
    WHERE transaction_id <> '' AND transaction_timestamp IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC) = 1
)
