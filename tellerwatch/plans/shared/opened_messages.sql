-- Walks each message body field by field. `opened` is every message; its fields are null unless it is decodable.
walk AS (
    SELECT msg_offset, msg_value[6:] AS rest, []::BLOB[] AS fields FROM topic_messages
    UNION ALL
    SELECT msg_offset, rest[(skip + size + 1)::BIGINT:], list_append(fields, rest[skip + 1:(skip + size)::BIGINT])
    FROM (
        SELECT *,
            if(len(fields) = 2, 0, len(varint)) AS skip,
            if(len(fields) = 2, 16, list_sum(list_transform(
                varint, lambda byte, i: (('0x' || byte)::INTEGER & 127)::HUGEINT << (7 * (i - 1))
            ))) AS zigzag,
            zigzag // 2 AS size
        FROM (
            SELECT *, regexp_extract_all(regexp_extract(hex(rest[:10]), '^([89A-F].)*[0-7].'), '..') AS varint
            FROM walk
            WHERE len(fields) < 7
        )
    )
    WHERE zigzag % 2 = 0 AND skip + size <= octet_length(rest)
),
records AS (
    SELECT * FROM (
        SELECT msg_offset,
            try(decode(fields[1])) AS transaction_id,
            try(decode(fields[2])) AS time_text,
            unhex(array_to_string(list_reverse(regexp_extract_all(hex(fields[3]), '..')), ''))::BIT::DOUBLE
                AS transaction_amount,
            try(decode(fields[4])) AS sender_account,
            try(decode(fields[5])) AS receiver_account,
            try(decode(fields[6])) AS transaction_type,
            try(decode(fields[7])) AS transaction_status
        FROM walk
        WHERE len(fields) = 7
    )
    WHERE COLUMNS(*) IS NOT NULL
),
$timed_records,
opened AS (
    SELECT *, transaction_id IS NOT NULL AS is_decodable FROM topic_messages LEFT JOIN timed_records USING (msg_offset)
)
