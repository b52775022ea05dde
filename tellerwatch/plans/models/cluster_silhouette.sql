WITH $whole_feed,
$scored_points,
clusters AS (
    SELECT prediction AS target, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
        var_pop(x) + var_pop(y) + var_pop(z) AS spread
    FROM points
    GROUP BY ALL
),
distances AS (
    SELECT feed_seq, prediction,
        max(distance * n / nullif(n - 1, 0)) FILTER (target = prediction) AS a,
        max(distance) FILTER (target <> prediction) AS b
    FROM (SELECT *, (x - mx) ^ 2 + (y - my) ^ 2 + (z - mz) ^ 2 + spread AS distance FROM points, clusters)
    GROUP BY ALL
),
silhouettes AS (
    SELECT prediction, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
    FROM distances
)
SELECT prediction AS cluster, count(*) AS points, avg(silhouette) AS mean_silhouette,
    (SELECT avg(silhouette) FROM silhouettes) AS overall_silhouette
FROM silhouettes
GROUP BY prediction
