WITH RECURSIVE
$topic_by_day,
$scored_members,
-- Each id once per batch, by its last scored copy.
verdicts AS (
    SELECT max(msg_offset) AS msg_offset, max(prediction) AS prediction FROM scored GROUP BY batch, transaction_id
),
counted AS (SELECT source.*, prediction FROM source LEFT JOIN verdicts USING (msg_offset))
$batch_totals
