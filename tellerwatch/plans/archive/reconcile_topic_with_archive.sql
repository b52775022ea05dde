WITH RECURSIVE
$opened_messages,
$accepted_messages,
equal AS (SELECT transaction_id, $detail_fields FROM accepted INTERSECT FROM txn_archive),
compared AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM equal) AS is_equal,
        transaction_id IN (SELECT transaction_id FROM txn_archive) AS is_stored
    FROM accepted
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS topic_ids,
    count(*) FILTER (NOT is_stored) AS missing, count(*) FILTER (is_stored AND NOT is_equal) AS differing,
    count(*) FILTER (is_equal) AS matching, min(msg_offset) FILTER (NOT is_equal) AS first_offset_to_replay
FROM compared
GROUP BY ALL
