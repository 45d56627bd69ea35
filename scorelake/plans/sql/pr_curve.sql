WITH {common},
ev AS (SELECT score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM ev),
s AS (SELECT DISTINCT score AS threshold FROM ev)
SELECT threshold,
  (SELECT count(*) FROM ev WHERE label = 1 AND score >= threshold) * 1.0 / (SELECT count(*) FROM ev WHERE score >= threshold) AS precision,
  CASE WHEN (SELECT p FROM t) > 0 THEN (SELECT count(*) FROM ev WHERE label = 1 AND score >= threshold) * 1.0 / (SELECT p FROM t) END AS recall
FROM s
