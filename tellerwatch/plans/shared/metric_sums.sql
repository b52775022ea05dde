$metric_rows,
sums AS (SELECT count(*) AS batches, max(updated_at) AS updated_at, coalesce(sum(COLUMNS('^n_')), 0) FROM metric_rows)
