WITH RECURSIVE
$opened_messages
SELECT
    CASE WHEN octet_length(msg_value) >= 5 THEN ('0x' || hex(msg_value[:1]))::INTEGER END AS magic_byte,
    CASE WHEN octet_length(msg_value) >= 5 THEN ('0x' || hex(msg_value[2:5]))::BIGINT END AS schema_id,
    count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS tombstones,
    count(*) FILTER (is_decodable) AS decodable,
    count(*) FILTER (msg_key IS NULL) AS null_keys,
    count(*) FILTER (msg_key <> encode(transaction_id)) AS wrong_keys,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM opened
GROUP BY ALL
