WITH $marked_archive,
senders AS (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, sender_account, count(*) AS alerted,
        coalesce(sum(transaction_amount), 0) AS alerted_amount
    FROM marked
    WHERE is_alerted AND sender_account IS NOT NULL AND transaction_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY alerted_amount DESC, alerted DESC, sender_account))::INTEGER
        AS place,
    sender_account, alerted, alerted_amount, sum(alerted_amount) OVER (PARTITION BY event_date) AS day_alerted_amount
FROM senders
QUALIFY place <= 20
