WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
o AS (SELECT DISTINCT trim(tiers_client) AS tiers_client FROM subscriber_outcomes
      WHERE periode_souscription = '022026' AND tiers_client IS NOT NULL),
m AS (SELECT sc.*, o.tiers_client IS NOT NULL AS hit FROM sc LEFT JOIN o USING (tiers_client)),
pairs AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u,
                 count(*) AS np FROM m a JOIN m b ON a.hit AND NOT b.hit)
SELECT CAST((SELECT count(*) FROM sc) AS BIGINT) AS n_scored, CAST((SELECT count(*) FROM o) AS BIGINT) AS n_outcomes,
       CAST((SELECT count(*) FROM m WHERE hit) AS BIGINT) AS found,
       CAST((SELECT count(*) FROM o) - (SELECT count(*) FROM m WHERE hit) AS BIGINT) AS not_found,
       (SELECT avg(score) FROM m WHERE hit) AS mean_score_found,
       (SELECT quantile_cont(score, 0.5) FROM m WHERE hit) AS median_score_found,
       (SELECT CASE WHEN np > 0 THEN u / np END FROM pairs) AS auc
