WITH $training_records
SELECT transaction_id, $detail_fields,
    (transaction_status IS NOT DISTINCT FROM 'failed')::INTEGER AS is_failed_transaction
FROM timed_records
