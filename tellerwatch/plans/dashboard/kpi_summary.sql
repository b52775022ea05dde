WITH $metric_sums
SELECT $figures, updated_at
FROM sums
