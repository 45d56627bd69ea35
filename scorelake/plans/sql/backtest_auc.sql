WITH {common},
o AS (SELECT DISTINCT trim(tiers_client) AS tiers_client FROM subscriber_outcomes
      WHERE periode_souscription = '022026' AND tiers_client IS NOT NULL),
bt AS (SELECT s.score, o.tiers_client IS NOT NULL AS pos FROM scores s LEFT JOIN o USING (tiers_client) WHERE s.periode_trt = '012026'),
b AS (SELECT sum(CASE WHEN a.score > c.score THEN 1.0 WHEN a.score = c.score THEN 0.5 ELSE 0 END) / count(*) AS auc
      FROM bt a JOIN bt c ON a.pos AND NOT c.pos),
ev AS (SELECT score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
t AS (SELECT sum(CASE WHEN a.score > c.score THEN 1.0 WHEN a.score = c.score THEN 0.5 ELSE 0 END) / count(*) AS auc
      FROM ev a JOIN ev c ON a.label = 1 AND c.label = 0)
SELECT (SELECT auc FROM b) AS backtest_auc, (SELECT auc FROM t) AS test_auc,
       (SELECT auc FROM t) - (SELECT auc FROM b) AS gap,
       CAST((SELECT count(*) FROM bt WHERE pos) AS BIGINT) AS n_positive_backtest
