WITH $metric_rows
SELECT updated_at, $figures
FROM (SELECT updated_at, sum(COLUMNS('^n_')) OVER (ORDER BY updated_at) FROM metric_rows)
