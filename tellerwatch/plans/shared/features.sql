window_transactions_count, window_total_amount, window_failed_transactions
