WITH $whole_feed,
$scored_members
SELECT transaction_id, count(*) AS windows_scored, sum(prediction)::BIGINT AS fraud_windows,
    max(prediction) = 1 AS is_fraud, min(window_start) FILTER (prediction = 1) AS first_fraud_window
FROM (SELECT DISTINCT transaction_id, sender_account, window_start, prediction FROM scored)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
