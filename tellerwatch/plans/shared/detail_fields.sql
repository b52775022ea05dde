transaction_timestamp, transaction_amount, sender_account, receiver_account, transaction_type, transaction_status
