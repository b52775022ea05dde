WITH RECURSIVE
$topic_by_day,
$scored_members,
alerts AS (SELECT transaction_id, max(batch) AS batch FROM scored WHERE prediction = 1 GROUP BY ALL)
SELECT batch AS updated_at, messages,
    (SELECT count(DISTINCT transaction_id) FROM scored WHERE batch = days.batch) AS scored_ids,
    (SELECT count(DISTINCT transaction_id) FROM scored WHERE batch = days.batch AND prediction = 1) AS fraud_ids,
    (SELECT count(*) FROM alerts WHERE batch = days.batch) AS alerts_stored
FROM (SELECT batch, count(*) AS messages FROM source GROUP BY ALL) AS days
