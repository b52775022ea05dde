WITH source AS (
    SELECT *, 0 AS batch FROM txn_feed
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed_seq DESC) = 1
),
$scored_members,
judged AS (
    SELECT feed_seq, received_at AS alert_timestamp, transaction_timestamp, amount, failed, max(prediction) AS fraud
    FROM scored
    GROUP BY ALL
)
SELECT to_timestamp(floor(epoch_us(transaction_timestamp) / 3600e6) * 3600) AS hour_start,
    count(*) AS total_transactions_count,
    sum(fraud)::BIGINT AS fraud_transactions_count,
    sum(fraud * $detection_seconds)::BIGINT AS total_detection_time,
    fsum((1 - fraud) * amount) AS total_normal_amount,
    fsum(fraud * amount) AS total_fraud_amount,
    sum((1 - fraud) * failed)::BIGINT AS normal_failed_count,
    sum(fraud * failed)::BIGINT AS fraud_failed_count
FROM judged
GROUP BY ALL
