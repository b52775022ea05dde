WITH $marked_archive
SELECT receiver_account, count(*) AS receipts, count(*) FILTER (is_alerted) AS alerted_receipts,
    coalesce(sum(transaction_amount), 0) AS received_amount,
    coalesce(sum(transaction_amount) FILTER (is_alerted), 0) AS alerted_amount,
    count(DISTINCT sender_account) FILTER (is_alerted) AS alerted_senders,
    (receiver_account IN (SELECT sender_account FROM marked WHERE is_alerted)) IS TRUE AS sends_alerted
FROM marked
WHERE transaction_status = 'completed' AND receiver_account IS NOT NULL
GROUP BY receiver_account
HAVING alerted_receipts > 0
