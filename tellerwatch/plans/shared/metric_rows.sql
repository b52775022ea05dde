metric_rows AS (
    SELECT updated_at,
        coalesce(total_transactions_count, 0) AS n_all, coalesce(fraud_transactions_count, 0) AS n_fraud,
        coalesce(total_detection_time, 0) AS n_seconds,
        coalesce(total_normal_amount, 0) AS n_normal_amount, coalesce(total_fraud_amount, 0) AS n_fraud_amount,
        coalesce(normal_failed_count, 0) AS n_normal_failed, coalesce(fraud_failed_count, 0) AS n_fraud_failed
    FROM metrics_log
)
