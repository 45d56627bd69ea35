WITH {common},
nc AS (SELECT tiers_client, trim(periode_trt) AS periode_trt, count(*) AS n FROM credit_contracts
       WHERE tiers_client IS NOT NULL GROUP BY 1, 2),
m AS (SELECT s.label, s.score AS a, round(coalesce(nc.n, 0) / (coalesce(nc.n, 0) + 1.0), 4) AS b
      FROM scores s LEFT JOIN nc USING (tiers_client, periode_trt) WHERE s.periode_trt = '112025' AND s.label IS NOT NULL),
ws AS (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7, 0.8]::DOUBLE[]) AS w),
l AS (SELECT w, label, w * a + (1 - w) * b AS s FROM m, ws),
au AS (SELECT ws.w, (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) / count(*)
                     FROM l p JOIN l n ON p.w = ws.w AND n.w = ws.w AND p.label = 1 AND n.label = 0) AS auc FROM ws)
SELECT w, auc, CASE WHEN row_number() OVER (ORDER BY auc DESC NULLS LAST, w) = 1 THEN 1 ELSE 0 END AS is_best FROM au
