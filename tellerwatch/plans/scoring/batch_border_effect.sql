WITH source AS (
    SELECT *, floor(epoch_us(received_at) / 60e6) AS batch FROM txn_feed
    UNION ALL
    SELECT *, NULL FROM txn_feed
),
$scored_members,
windows AS (SELECT DISTINCT batch, sender_account, window_start, window_transactions_count AS n, prediction FROM scored)
SELECT sender_account, window_start, count(batch) AS pieces,
    max(n) FILTER (batch IS NULL) AS window_transactions_count,
    max(prediction) FILTER (batch IS NULL) AS whole_prediction,
    count(batch) FILTER (prediction = 1) AS fraud_pieces,
    (whole_prediction * coalesce(sum(n) FILTER (batch IS NOT NULL AND prediction = 0), 0))::BIGINT AS missed_rows
FROM windows
GROUP BY sender_account, window_start
HAVING pieces > 1
