velocity AS (
    SELECT *, count(*) OVER recent AS trailing_count, fsum($finite_amount) OVER recent AS trailing_amount
    FROM txn_feed
    WHERE sender_account IS NOT NULL AND transaction_timestamp IS NOT NULL
    WINDOW recent AS (
        PARTITION BY sender_account ORDER BY epoch_us(transaction_timestamp)
        RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW
    )
)
