WITH RECURSIVE $marked_archive,
payments AS (
    SELECT *, epoch_us(transaction_timestamp) AS micros FROM marked
    WHERE transaction_status = 'completed' AND transaction_timestamp IS NOT NULL AND sender_account <> receiver_account
),
chains AS (
    SELECT transaction_id, receiver_account, micros, 0 AS hops FROM payments WHERE is_alerted
    UNION
    SELECT onward.transaction_id, onward.receiver_account, onward.micros, hops + 1
    FROM chains JOIN payments AS onward
        ON onward.sender_account = chains.receiver_account AND onward.micros - chains.micros BETWEEN 1 AND 3600000000
    WHERE hops < 5
)
SELECT transaction_id, hops, sender_account, receiver_account, transaction_timestamp, transaction_amount
FROM payments JOIN (SELECT transaction_id, min(hops) AS hops FROM chains GROUP BY ALL) USING (transaction_id)
