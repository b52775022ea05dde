WITH $metric_rows,
hours AS (
    SELECT to_timestamp(floor(epoch_us(updated_at) / 3600e6) * 3600) AS hour_start,
        count(*) AS batches, sum(COLUMNS('^n_'))
    FROM metric_rows
    GROUP BY hour_start
)
SELECT hour_start, batches, $figures
FROM hours
