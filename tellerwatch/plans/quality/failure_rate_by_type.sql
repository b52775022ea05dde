SELECT coalesce(kind, 'all') AS type_group, count(*) AS transactions,
    count(*) FILTER (transaction_status = 'failed') AS failed,
    count(*) FILTER (transaction_status = 'completed') AS completed,
    count(*) FILTER (coalesce(transaction_status, '') NOT IN ('failed', 'completed')) AS other_status,
    if(transactions > 0, 100 * failed / transactions, 0) AS failed_pct
FROM (SELECT $type_group AS kind, transaction_status FROM txn_feed)
GROUP BY ROLLUP (kind)
