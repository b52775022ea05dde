WITH $whole_feed,
$scored_members
SELECT transaction_id, count(*) AS fraud_windows, min(window_start) AS first_fraud_window
FROM (SELECT DISTINCT transaction_id, sender_account, window_start FROM scored WHERE prediction = 1)
WHERE transaction_id IS NOT NULL
GROUP BY ALL
