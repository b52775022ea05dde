WITH RECURSIVE
$topic_by_day,
$scored_members,
-- Each message once for every prediction of its id.
counted AS (SELECT source.*, prediction FROM source LEFT JOIN scored USING (batch, transaction_id))
$batch_totals
