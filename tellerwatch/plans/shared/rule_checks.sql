checks AS (
    SELECT feed_seq, unnest([
        {rule_no: 1, rule_name: 'missing_id', broken: coalesce(transaction_id, '') = ''},
        {rule_no: 2, rule_name: 'repeated_id', broken: coalesce(transaction_id, '') <> '' AND arrival > 1},
        {rule_no: 3, rule_name: 'missing_time', broken: transaction_timestamp IS NULL},
        {rule_no: 4, rule_name: 'bad_amount', broken: (transaction_amount BETWEEN 10 AND 10000) IS NOT TRUE},
        {rule_no: 5, rule_name: 'bad_sender', broken: (sender_account SIMILAR TO 'account-[0-9]{6,}') IS NOT TRUE},
        {rule_no: 6, rule_name: 'bad_receiver', broken: (receiver_account SIMILAR TO 'account-[0-9]{6,}') IS NOT TRUE},
        {rule_no: 7, rule_name: 'self_transfer', broken: (sender_account = receiver_account) IS TRUE},
        {rule_no: 8, rule_name: 'unknown_type', broken: $type_group = 'other'},
        {rule_no: 9, rule_name: 'unknown_status', broken: (transaction_status IN ('completed', 'failed')) IS NOT TRUE}
    ], recursive := true)
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY feed_seq) AS arrival FROM txn_feed)
)
