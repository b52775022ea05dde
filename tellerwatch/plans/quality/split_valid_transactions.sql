WITH $rule_checks,
faulty AS (SELECT feed_seq, string_agg(rule_name, ',' ORDER BY rule_no) AS faults FROM checks WHERE broken GROUP BY ALL)
SELECT feed_seq, transaction_id, (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    if(faults IS NULL, 'valid', 'quarantine') AS destination, coalesce(faults, '') AS faults
FROM txn_feed LEFT JOIN faulty USING (feed_seq)
