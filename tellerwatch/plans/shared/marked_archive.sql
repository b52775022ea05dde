marked AS (SELECT *, transaction_id IN (SELECT transaction_id FROM alert_log) AS is_alerted FROM txn_archive)
