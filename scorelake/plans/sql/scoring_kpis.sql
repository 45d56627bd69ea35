WITH {common},
sc AS (SELECT score FROM scores WHERE periode_trt = '012026')
SELECT CAST(count(*) AS BIGINT) AS n_scored, CAST(count(*) FILTER (WHERE score >= 0.5) AS BIGINT) AS n_targeted,
       round(100.0 * count(*) FILTER (WHERE score >= 0.5) / count(*), 2) AS pct_targeted,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM sc
