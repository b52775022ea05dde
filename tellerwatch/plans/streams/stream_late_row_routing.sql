SELECT CASE WHEN delay IS NULL THEN 'untimed' WHEN delay > 10000000 THEN 'late' ELSE 'on_time' END AS route,
    (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS transactions,
    fsum($finite_amount) AS total_amount, max(delay) / 1e6 AS max_delay_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(transaction_timestamp) AS delay FROM txn_feed)
GROUP BY ALL
