WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
e AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges FROM sc),
d AS (SELECT score, 1 + len(list_filter(e.edges, lambda x: x < score)) AS decile FROM sc, e)
SELECT CAST(count(*) FILTER (WHERE score >= 0.5 AND decile IN (9, 10)) AS BIGINT) AS n_listed,
       avg(score) FILTER (WHERE score >= 0.5 AND decile IN (9, 10)) AS mean_score,
       round(100.0 * count(*) FILTER (WHERE score >= 0.5 AND decile IN (9, 10)) / count(*), 2) AS pct_of_scored
FROM d
