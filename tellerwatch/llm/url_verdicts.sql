WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS best,
           list_max(list_intersect(
               regexp_extract_all(host || path, '[A-Za-z0-9]+'),
               ['bets', 'betting', 'casino', 'cialis', 'jackpot', 'pills', 'poker', 'porn', 'viagra', 'xxx']
           )) AS word
    FROM urls u
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(best.rule IS NULL, word, NULL) AS spam_word
FROM judged
