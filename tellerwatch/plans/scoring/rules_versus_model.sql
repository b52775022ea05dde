WITH $whole_feed,
$scored_members,
$trailing_minute
SELECT trailing_count >= 3 AS is_burst, (transaction_amount BETWEEN 5001 AND 10000) IS TRUE AS is_high_amount,
    count(*) AS transactions, sum(fraud)::BIGINT AS flagged, 100 * avg(fraud) AS flagged_pct
FROM velocity JOIN (SELECT feed_seq, max(prediction) AS fraud FROM scored GROUP BY ALL) USING (feed_seq)
GROUP BY ALL
