WITH $metric_sums,
quotients AS (
    SELECT updated_at, cards.*
    FROM sums, LATERAL (VALUES
        (1, 'Total Transactions', 'scored so far', 'count', n_all, 1),
        (2, 'Fraudulent Transactions', 'flagged so far', 'count', n_fraud, 1),
        (3, 'Fraudulent Transactions PCT', 'share of all scored', 'percent', n_fraud, n_all),
        (4, 'AVG Detection Time', 'between event and alert', 'duration', n_seconds, n_fraud),
        (5, 'Normal Transactions AVG Amount', 'mean normal payment', 'currency', n_normal_amount, n_all - n_fraud),
        (6, 'Fraudulent Transactions AVG Amount', 'mean flagged payment', 'currency', n_fraud_amount, n_fraud),
        (7, 'Normal Transactions Failure PCT', 'normal payments that failed',
            'percent', n_normal_failed, n_all - n_fraud),
        (8, 'Fraudulent Transactions Failure PCT', 'flagged payments that failed', 'percent', n_fraud_failed, n_fraud)
    ) AS cards(card_no, card_title, card_unit, kind, numerator, denominator)
),
$labelled_quotients
SELECT card_no, card_title, label AS card_value, card_unit,
    CASE WHEN card_no IN (2, 3, 6, 8) THEN 'fraud' WHEN card_no IN (5, 7) THEN 'normal' ELSE '' END AS card_class,
    coalesce(strftime(updated_at AT TIME ZONE 'UTC', '%H:%M:%S'), 'Unknown') AS last_updated
FROM labelled
