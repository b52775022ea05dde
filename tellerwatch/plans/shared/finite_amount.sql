if(isfinite(transaction_amount), transaction_amount, 0)
