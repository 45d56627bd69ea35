WITH {common},
ev AS (SELECT CASE WHEN periode_trt = '122025' THEN 'test' ELSE 'train' END AS split, score, label FROM scores
       WHERE label IS NOT NULL AND periode_trt IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025','122025')),
a AS (SELECT p.split, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) / count(*) AS auc
      FROM ev p JOIN ev n ON p.split = n.split AND p.label = 1 AND n.label = 0 GROUP BY 1),
w AS (SELECT (SELECT auc FROM a WHERE split = 'train') AS train_auc, (SELECT auc FROM a WHERE split = 'test') AS test_auc)
SELECT train_auc, test_auc, train_auc - test_auc AS gap,
       CASE WHEN train_auc - test_auc IS NULL THEN NULL WHEN train_auc - test_auc < 0.03 THEN 'none'
            WHEN train_auc - test_auc < 0.05 THEN 'slight' ELSE 'overfit' END AS verdict
FROM w
