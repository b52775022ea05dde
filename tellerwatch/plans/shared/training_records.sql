records AS (
    SELECT fields[1] AS transaction_id, fields[2] AS time_text,
        CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(fields[3] AS DOUBLE)) THEN try_cast(fields[3] AS DOUBLE) END AS transaction_amount,
        fields[4] AS sender_account, fields[5] AS receiver_account,
        fields[6] AS transaction_type, fields[7] AS transaction_status
    FROM (
        SELECT list_transform(
            regexp_extract_all(',' || csv_line, ',("[^"]*"|[^,]*)', 1), lambda field: nullif(trim(field, '"'), '')
        ) AS fields
        FROM training_lines
        WHERE csv_line NOT IN ('', concat_ws(
            ',', 'transaction_id', 'transaction_timestamp', 'transaction_amount', 'sender_account',
            'receiver_account', 'transaction_type', 'transaction_status'
        ))
    )
),
$timed_records
