-- Each timed row of `source` once for each of its two windows, and those windows within each `batch`.
members AS (
    SELECT source.*,
        to_timestamp((floor(epoch_us(transaction_timestamp) / 30e6) - back) * 30) AS window_start,
        if(isfinite(transaction_amount::DOUBLE), transaction_amount::DOUBLE, 0) AS amount,
        (transaction_status IS NOT DISTINCT FROM 'failed')::INTEGER AS failed
    FROM source, (VALUES (0), (1)) AS shifts(back)
    WHERE transaction_timestamp IS NOT NULL
),
featured AS (
    SELECT *,
        count(*) OVER own AS window_transactions_count,
        fsum(amount) OVER own AS window_total_amount,
        (sum(failed) OVER own)::BIGINT AS window_failed_transactions
    FROM members
    WINDOW own AS (PARTITION BY batch, sender_account, window_start)
)
