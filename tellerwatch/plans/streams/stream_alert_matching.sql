SELECT DISTINCT transaction_id, alert_timestamp, sender_account, transaction_amount,
    $detection_seconds AS detection_seconds
FROM alert_log JOIN txn_archive USING (transaction_id)
WHERE epoch_us(alert_timestamp) - epoch_us(transaction_timestamp) BETWEEN -10000000 AND 600000000
