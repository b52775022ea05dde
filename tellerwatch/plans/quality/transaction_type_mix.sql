WITH expected(kind, pct) AS (
    VALUES ('transfer', 30), ('payment', 25), ('deposit', 15), ('purchase', 20), ('donation', 10), ('other', 0)
),
observed AS (SELECT $type_group AS kind, count(*) AS n, 100 * n / sum(n) OVER () AS share FROM txn_feed GROUP BY kind)
SELECT kind AS transaction_type, coalesce(n, 0) AS transactions, coalesce(share, 0) AS observed_pct,
    pct::DOUBLE AS expected_pct, observed_pct / nullif(pct, 0) AS observed_to_expected
FROM expected LEFT JOIN observed USING (kind)
