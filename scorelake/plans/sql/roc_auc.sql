WITH {common},
ev AS (SELECT * FROM scores WHERE label IS NOT NULL AND periode_trt IN
       ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025','112025','122025')),
pairs AS (
  SELECT p.periode_trt, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM ev p JOIN ev n ON p.periode_trt = n.periode_trt AND p.label = 1 AND n.label = 0
  GROUP BY 1
),
cnt AS (SELECT periode_trt, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
        FROM ev GROUP BY 1)
SELECT c.periode_trt, CAST(c.n_pos AS BIGINT) AS n_pos, CAST(c.n_neg AS BIGINT) AS n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.u / (c.n_pos * c.n_neg) END AS auc
FROM cnt c LEFT JOIN pairs p USING (periode_trt)
