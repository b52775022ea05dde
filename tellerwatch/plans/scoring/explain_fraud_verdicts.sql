WITH source AS (SELECT *, 0 AS batch FROM txn_archive),
$scored_members
SELECT transaction_id, sender_account, window_start,
    (x - c0_count) ^ 2 - (x - c1_count) ^ 2 AS pull_count,
    (y - c0_amount) ^ 2 - (y - c1_amount) ^ 2 AS pull_amount,
    (z - c0_failed) ^ 2 - (z - c1_failed) ^ 2 AS pull_failed,
    pull_count + pull_amount + pull_failed AS margin,
    CASE greatest(pull_count, pull_amount, pull_failed)
        WHEN pull_count THEN 'count' WHEN pull_amount THEN 'amount' ELSE 'failed'
    END AS main_reason
FROM scored
WHERE prediction = 1
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY window_start) = 1
