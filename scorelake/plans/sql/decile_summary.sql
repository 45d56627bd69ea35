WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
e AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges FROM sc),
d AS (SELECT score, CAST(1 + len(list_filter(e.edges, lambda x: x < score)) AS INTEGER) AS decile FROM sc, e)
SELECT decile, CAST(count(*) AS BIGINT) AS n_customers, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM d GROUP BY decile
