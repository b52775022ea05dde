SELECT transaction_id, $detail_fields, alert_timestamp, txn_archive.transaction_id IS NOT NULL AS is_archived,
    $detection_seconds AS detection_seconds
FROM (SELECT transaction_id, max(alert_timestamp) AS alert_timestamp FROM alert_log GROUP BY ALL)
LEFT JOIN txn_archive USING (transaction_id)
