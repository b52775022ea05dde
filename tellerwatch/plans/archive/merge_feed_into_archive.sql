WITH incoming AS (
    SELECT * EXCLUDE (feed_seq, received_at) REPLACE (
        date_trunc('millisecond', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS transaction_timestamp,
        try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)) AS transaction_amount
    )
    FROM txn_feed
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed_seq DESC) = 1
)
SELECT *, 'untouched' AS merge_action FROM txn_archive ANTI JOIN incoming USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN txn_archive USING (transaction_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM txn_archive)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM txn_archive) SEMI JOIN txn_archive USING (transaction_id)
