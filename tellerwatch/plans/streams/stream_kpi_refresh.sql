WITH $metric_sums
SELECT batches, $figures, updated_at
FROM sums
