WITH {common},
ev AS (SELECT tiers_client, score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
r AS (SELECT row_number() OVER (ORDER BY score DESC, tiers_client) AS rk, label FROM ev),
tot AS (SELECT count(*) AS n, sum(label) AS p FROM ev),
pts AS (SELECT CAST(p AS INTEGER) AS pct_top, CAST(floor(p * (SELECT n FROM tot) / 100) AS BIGINT) AS n_top
        FROM range(10, 101, 10) t(p))
SELECT pct_top, n_top,
       CASE WHEN (SELECT p FROM tot) > 0 THEN round(100.0 * (SELECT coalesce(sum(label), 0) FROM r WHERE rk <= n_top) / (SELECT p FROM tot), 2) END AS pct_positives_captured
FROM pts
