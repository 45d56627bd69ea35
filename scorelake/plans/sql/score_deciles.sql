WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
e AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges FROM sc)
SELECT tiers_client, score,
       CAST(1 + len(list_filter(e.edges, lambda x: x < score)) AS INTEGER) AS decile,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS target
FROM sc, e
