-- `records` has a column time_text; `timed_records` adds its instant, null if it is unreadable.
timed_records AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_text,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
        ) AND NOT starts_with(time_text, '0000') THEN
            try_cast(time_text || if(regexp_matches(time_text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
        END AS transaction_timestamp
    FROM records
)
