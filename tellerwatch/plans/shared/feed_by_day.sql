source AS (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS batch FROM txn_feed)
