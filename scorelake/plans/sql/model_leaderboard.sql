WITH {common},
nc AS (SELECT tiers_client, trim(periode_trt) AS periode_trt, count(*) AS n FROM credit_contracts
       WHERE tiers_client IS NOT NULL GROUP BY 1, 2),
m AS (SELECT s.periode_trt, s.label, s.score AS contacts, round(coalesce(nc.n, 0) / (coalesce(nc.n, 0) + 1.0), 4) AS contracts
      FROM scores s LEFT JOIN nc USING (tiers_client, periode_trt) WHERE s.label IS NOT NULL),
l AS (SELECT CASE WHEN periode_trt = '122025' THEN 'test' ELSE 'train' END AS split, label, x.model_name, x.score
      FROM m, (SELECT unnest(['contacts', 'contracts', 'blend']) AS model_name) x0,
           LATERAL (SELECT x0.model_name AS model_name,
                           CASE x0.model_name WHEN 'contacts' THEN contacts WHEN 'contracts' THEN contracts
                                ELSE round((contacts + contracts) / 2, 4) END AS score) x
      WHERE periode_trt IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025','122025')),
a AS (SELECT p.model_name, p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) / count(*) AS auc
      FROM l p JOIN l n ON p.model_name = n.model_name AND p.split = n.split AND p.label = 1 AND n.label = 0 GROUP BY 1, 2),
r AS (SELECT model_name, CASE WHEN count(*) FILTER (WHERE label = 1) > 0
              THEN count(*) FILTER (WHERE label = 1 AND score >= 0.5) * 1.0 / count(*) FILTER (WHERE label = 1) ELSE 0 END AS recall
      FROM l WHERE split = 'test' GROUP BY 1),
w AS (SELECT r.model_name, (SELECT auc FROM a WHERE a.model_name = r.model_name AND split = 'test') AS test_auc,
             (SELECT auc FROM a WHERE a.model_name = r.model_name AND split = 'train') AS train_auc, r.recall FROM r)
SELECT model_name, test_auc, recall, train_auc - test_auc AS gap,
       test_auc - (SELECT test_auc FROM w WHERE model_name = 'contacts') AS gain,
       CAST(row_number() OVER (ORDER BY test_auc DESC NULLS LAST, model_name) AS INTEGER) AS rank_no
FROM w
