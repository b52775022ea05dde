WITH $whole_feed,
$scored_members
SELECT DISTINCT ON (sender_account, window_start)
    sender_account, window_start, $features, distance_0, distance_1, prediction
FROM scored
