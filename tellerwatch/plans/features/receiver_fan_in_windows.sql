WITH $whole_feed,
$sliding_windows
SELECT receiver_account, window_start, count(*) AS window_transactions_count, fsum(amount) AS window_total_amount,
    sum(failed)::BIGINT AS window_failed_transactions, count(DISTINCT sender_account) AS distinct_senders
FROM members
GROUP BY ALL
