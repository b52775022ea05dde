WITH records AS (SELECT * RENAME (transaction_timestamp AS time_text) FROM txn_outbox),
$timed_records
SELECT transaction_id, $detail_fields,
    (transaction_status IS NOT DISTINCT FROM 'failed')::INTEGER AS is_failed_transaction,
    CASE WHEN transaction_timestamp IS NULL THEN time_text END AS unreadable_time
FROM timed_records
