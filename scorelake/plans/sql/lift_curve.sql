WITH {common},
ev AS (SELECT tiers_client, score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
r AS (SELECT tiers_client, row_number() OVER (ORDER BY score DESC, tiers_client) AS rank_no,
             sum(label) OVER (ORDER BY score DESC, tiers_client ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
             count(*) OVER () AS n, sum(label) OVER () AS p FROM ev)
SELECT CAST(rank_no AS BIGINT) AS rank_no, tiers_client, rank_no * 1.0 / n AS pct_population,
       CASE WHEN p > 0 THEN cp * 1.0 / p END AS pct_positives,
       CASE WHEN p > 0 THEN (cp * 1.0 / p) / (rank_no * 1.0 / n) END AS lift
FROM r
