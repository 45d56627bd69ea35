WITH {common},
ev AS (SELECT score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM ev),
s AS (SELECT DISTINCT score AS threshold FROM ev)
SELECT threshold,
  CASE WHEN (SELECT n FROM t) > 0 THEN (SELECT count(*) FROM ev WHERE label = 0 AND score >= threshold) * 1.0 / (SELECT n FROM t) END AS fpr,
  CASE WHEN (SELECT p FROM t) > 0 THEN (SELECT count(*) FROM ev WHERE label = 1 AND score >= threshold) * 1.0 / (SELECT p FROM t) END AS tpr
FROM s
