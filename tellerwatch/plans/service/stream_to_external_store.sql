WITH RECURSIVE
$topic_by_day,
$scored_members,
in_cents AS (SELECT *, try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)) AS cents FROM source)
SELECT 'transactions' AS target_table, (received_at AT TIME ZONE 'UTC')::DATE AS batch_date, transaction_id,
    date_trunc('millisecond', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS row_timestamp,
    cents AS transaction_amount
FROM in_cents
WHERE transaction_id <> '' AND transaction_timestamp IS NOT NULL AND cents IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch, transaction_id ORDER BY msg_offset DESC) = 1
UNION ALL
SELECT DISTINCT 'fraud_alerts', (received_at AT TIME ZONE 'UTC')::DATE, transaction_id, batch, NULL::DECIMAL(18, 2)
FROM scored
WHERE prediction = 1
