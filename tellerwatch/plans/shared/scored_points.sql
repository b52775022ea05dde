$scored_members,
points AS (SELECT * FROM scored WHERE transaction_id IS NOT NULL AND epoch(window_start) % 60 = 0)
