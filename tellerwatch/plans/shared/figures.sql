n_all::BIGINT AS total_transactions_count,
    n_fraud::BIGINT AS fraud_transactions_count,
    if(n_all > 0, 100 * n_fraud / n_all, 0) AS fraud_transactions_pct,
    if(n_fraud > 0, n_seconds / n_fraud, 0) AS avg_detection_time,
    if(n_all > n_fraud, n_normal_amount / (n_all - n_fraud), 0) AS avg_normal_amount,
    if(n_fraud > 0, n_fraud_amount / n_fraud, 0) AS avg_fraud_amount,
    if(n_all > n_fraud, 100 * n_normal_failed / (n_all - n_fraud), 0) AS normal_failed_pct,
    if(n_fraud > 0, 100 * n_fraud_failed / n_fraud, 0) AS fraud_failed_pct
