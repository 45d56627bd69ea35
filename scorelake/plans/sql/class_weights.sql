WITH {common},
t AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM spine
      WHERE label IS NOT NULL AND periode_trt IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025')),
r AS (SELECT n0, n1, n0 + n1 AS n, CAST(floor(n0 / n1) AS DOUBLE) AS r FROM t WHERE n1 > 0)
SELECT 'balanced' AS scheme, n / (2.0 * n0) AS weight_negative, n / (2.0 * n1) AS weight_positive FROM r
UNION ALL SELECT 'r', 1.0, r FROM r
UNION ALL SELECT 'r_075', 1.0, 0.75 * r FROM r
UNION ALL SELECT 'r_050', 1.0, 0.5 * r FROM r
UNION ALL SELECT 'r_025', 1.0, 0.25 * r FROM r
UNION ALL SELECT 'sqrt10', 1.0, 10 * sqrt(r) FROM r
UNION ALL SELECT 'sqrt', 1.0, sqrt(r) FROM r
UNION ALL SELECT 'cbrt', 1.0, cbrt(r) FROM r
UNION ALL SELECT 'log', 1.0, ln(r) FROM r
