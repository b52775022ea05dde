WITH $marked_archive
SELECT transaction_id, sender_account, transaction_timestamp,
    count(*) OVER recent AS prior_transactions,
    count(*) FILTER (transaction_status = 'failed') OVER recent AS prior_failed,
    count(*) FILTER (is_alerted) OVER recent AS prior_alerted,
    coalesce(sum(transaction_amount) OVER recent, 0) AS prior_amount,
    max(transaction_timestamp) OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_timestamp
FROM marked
WHERE sender_account IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW own AS (PARTITION BY sender_account ORDER BY epoch_us(transaction_timestamp)),
    recent AS (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
QUALIFY is_alerted
