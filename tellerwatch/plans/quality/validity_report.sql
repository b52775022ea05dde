WITH $rule_checks,
rules AS (
    SELECT unnest([
        'missing_id', 'repeated_id', 'missing_time', 'bad_amount', 'bad_sender', 'bad_receiver', 'self_transfer',
        'unknown_type', 'unknown_status'
    ]) AS rule_name
)
SELECT rule_name, count(*) FILTER (broken) AS violations, count(feed_seq) AS rows_checked,
    if(rows_checked > 0, 100 * violations / rows_checked, 0) AS violation_pct
FROM rules LEFT JOIN checks USING (rule_name)
GROUP BY rule_name
