(floor(epoch_us(alert_timestamp) / 1e6) - floor(epoch_us(transaction_timestamp) / 1e6))::BIGINT
