WITH RECURSIVE
$topic_by_day,
$scored_members
SELECT transaction_id, max(batch) AS alert_timestamp FROM scored WHERE prediction = 1 GROUP BY ALL
