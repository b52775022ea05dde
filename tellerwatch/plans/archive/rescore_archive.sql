WITH source AS (SELECT *, 0 AS batch FROM txn_archive),
$scored_members,
verdicts AS (SELECT transaction_id, max(prediction) AS fraud FROM scored GROUP BY ALL),
earlier AS (SELECT transaction_id, max(alert_timestamp) AS previous_alert FROM alert_log GROUP BY ALL)
SELECT transaction_id,
    CASE fraud WHEN 1 THEN if(previous_alert IS NULL, 'raised', 'confirmed') WHEN 0 THEN 'cleared' ELSE 'unscored' END
        AS outcome,
    previous_alert
FROM verdicts FULL JOIN earlier USING (transaction_id)
WHERE fraud = 1 OR previous_alert IS NOT NULL
