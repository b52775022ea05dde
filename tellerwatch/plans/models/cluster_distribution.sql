WITH $whole_feed,
$scored_points
SELECT prediction AS cluster, count(*) AS transactions,
    ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100 AS percentage,
    avg(window_transactions_count) AS mean_count, avg(window_total_amount) AS mean_amount,
    avg(window_failed_transactions) AS mean_failed, count(DISTINCT sender_account) AS senders
FROM points
GROUP BY prediction
