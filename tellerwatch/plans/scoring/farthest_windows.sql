WITH $whole_feed,
$scored_members,
worst AS (
    SELECT *, (window_start AT TIME ZONE 'UTC')::DATE AS event_date, round(distance_0, 6) AS distance
    FROM scored
    WHERE sender_account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_date, sender_account ORDER BY distance DESC, window_start) = 1
)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY distance DESC, sender_account))::INTEGER AS place,
    sender_account, window_start, $features, distance
FROM worst
QUALIFY place <= 100
