WITH {common},
ev AS (SELECT label, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted FROM scores
       WHERE periode_trt = '122025' AND label IS NOT NULL),
cells AS (SELECT l AS label, p AS predicted FROM (VALUES (0,0),(0,1),(1,0),(1,1)) t(l, p))
SELECT c.label, c.predicted, CAST(count(ev.label) AS BIGINT) AS n_rows
FROM cells c LEFT JOIN ev ON ev.label = c.label AND ev.predicted = c.predicted
GROUP BY 1, 2
