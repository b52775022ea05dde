SELECT transaction_id, max(alert_timestamp) AS alert_timestamp, min(alert_timestamp) AS first_alert_timestamp,
    count(*) AS writes, count(DISTINCT alert_timestamp) - 1 AS replays
FROM alert_log
GROUP BY transaction_id
