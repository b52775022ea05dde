-- The seven totals of each batch, over the rows of `counted` that have a prediction.
SELECT alert_timestamp AS updated_at,
    count(prediction) AS total_transactions_count,
    count(*) FILTER (prediction = 1) AS fraud_transactions_count,
    coalesce(sum($detection_seconds) FILTER (prediction = 1), 0)::BIGINT AS total_detection_time,
    trunc(coalesce(sum(cents) FILTER (prediction = 0), 0))::BIGINT AS total_normal_amount,
    trunc(coalesce(sum(cents) FILTER (prediction = 1), 0))::BIGINT AS total_fraud_amount,
    count(*) FILTER (prediction = 0 AND transaction_status = 'failed') AS normal_failed_count,
    count(*) FILTER (prediction = 1 AND transaction_status = 'failed') AS fraud_failed_count
FROM (
    SELECT *, batch AS alert_timestamp,
        if(abs(transaction_amount) <= 1e12, try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)), NULL) AS cents
    FROM counted
)
GROUP BY ALL
