WITH $training_records,
source AS (SELECT *, 'live' AS batch FROM txn_feed UNION ALL BY NAME SELECT *, 'train' AS batch FROM timed_records),
$sliding_windows,
measures AS (
    SELECT batch, (window_start AT TIME ZONE 'UTC')::DATE AS event_date,
        unnest(['count', 'amount', 'failed']) AS feature, unnest([$features]) AS value
    FROM featured
    WHERE transaction_id IS NOT NULL AND epoch(window_start) % 60 = 0
),
live AS (
    SELECT event_date, feature, count(*) AS points, avg(value) AS live_mean, stddev_samp(value) AS live_std
    FROM measures
    WHERE batch = 'live'
    GROUP BY ALL
),
train AS (
    SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_std
    FROM measures WHERE batch = 'train' GROUP BY ALL
)
SELECT live.*, train_mean, train_std, (live_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM live LEFT JOIN train USING (feature)
