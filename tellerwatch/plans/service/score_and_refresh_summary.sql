WITH RECURSIVE
$topic_by_day,
$scored_members,
counted AS (SELECT source.*, prediction FROM source LEFT JOIN scored USING (batch, transaction_id)),
-- The scorer's own rows take the place of the stored log.
metrics_log AS (
$batch_totals
),
$metric_sums
SELECT $figures, updated_at
FROM sums
