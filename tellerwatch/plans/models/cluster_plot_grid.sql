WITH $whole_feed,
$scored_points
SELECT prediction, window_transactions_count, window_failed_transactions,
    CASE WHEN abs(window_total_amount) <= 1e12 THEN floor(round(window_total_amount, 4) / 500)::BIGINT END
        AS amount_bin,
    count(*) AS points, avg(window_total_amount) AS mean_amount
FROM points
GROUP BY ALL
