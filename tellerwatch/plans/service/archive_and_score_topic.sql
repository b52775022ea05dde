WITH RECURSIVE
$topic_by_day,
$scored_members,
$accepted_messages
SELECT transaction_id, $detail_fields, alert_timestamp
FROM (SELECT transaction_id, max(batch) AS alert_timestamp FROM scored WHERE prediction = 1 GROUP BY ALL)
LEFT JOIN accepted USING (transaction_id)
