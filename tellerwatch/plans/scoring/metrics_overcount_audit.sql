WITH $feed_by_day,
$scored_members
SELECT batch AS batch_date, count(DISTINCT source.feed_seq) AS input_rows,
    count(prediction) AS reported_total, count(*) FILTER (prediction = 1) AS reported_fraud,
    count(DISTINCT scored.transaction_id) AS true_total,
    count(DISTINCT scored.transaction_id) FILTER (prediction = 1) AS true_fraud,
    if(true_total > 0, reported_total / true_total, 0) AS overcount_factor
FROM source LEFT JOIN scored USING (batch, transaction_id)
GROUP BY batch
