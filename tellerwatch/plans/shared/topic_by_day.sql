$opened_messages,
-- A batch is named by its clock, the midnight that ends the day.
source AS (SELECT *, to_timestamp((floor(epoch_us(received_at) / 86400e6) + 1) * 86400) AS batch FROM opened)
