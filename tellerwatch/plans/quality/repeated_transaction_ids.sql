SELECT transaction_id, count(*) AS copies, count(DISTINCT row($detail_fields)) AS versions,
    if(versions = 1, 'resend', 'conflict') AS repeat_kind,
    min(feed_seq) AS first_seq, max(feed_seq) AS last_seq,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM txn_feed
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
