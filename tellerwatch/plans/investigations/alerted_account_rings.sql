WITH RECURSIVE $marked_archive,
links AS (SELECT * FROM marked WHERE is_alerted AND sender_account <> receiver_account),
neighbours AS (
    SELECT sender_account AS account, receiver_account AS other FROM links
    UNION
    SELECT receiver_account, sender_account FROM links
),
-- Each account keeps taking the lowest label among its neighbours until none is lower.
labels(account, ring_id) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM neighbours
    UNION ALL
    SELECT neighbours.account, min(changed.ring_id)
    FROM labels AS changed
    JOIN neighbours ON neighbours.other = changed.account
    JOIN recurring.labels AS known ON known.account = neighbours.account
    WHERE changed.ring_id < known.ring_id
    GROUP BY ALL
),
rings AS (
    SELECT ring_id, count(DISTINCT account) AS ring_accounts, count(transaction_id) AS ring_transactions,
        coalesce(sum(transaction_amount), 0) AS ring_amount
    FROM labels LEFT JOIN links ON account = sender_account
    GROUP BY ALL
)
SELECT account, rings.* FROM labels JOIN rings USING (ring_id)
