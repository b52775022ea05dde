if(transaction_type IN ('transfer', 'payment', 'deposit', 'purchase', 'donation'), transaction_type, 'other')
