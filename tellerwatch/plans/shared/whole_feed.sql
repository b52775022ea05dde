source AS (SELECT *, 0 AS batch FROM txn_feed)
