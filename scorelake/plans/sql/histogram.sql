WITH v AS (SELECT CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END AS x FROM credit_contracts
           WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false)),
x AS (SELECT x FROM v WHERE x IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 20 AS w FROM x),
b AS (SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((x - s.lo) / s.w) AS INTEGER) + 1, 20) ELSE 1 END AS bin FROM x, s),
c AS (SELECT bin, count(*) AS n_values FROM b GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS lower, s.lo + bins.bin * s.w AS upper,
       CAST(coalesce(c.n_values, 0) AS BIGINT) AS n_values,
       CASE WHEN s.w > 0 THEN coalesce(c.n_values, 0) / (s.n * s.w) END AS density
FROM bins CROSS JOIN s LEFT JOIN c USING (bin) WHERE s.n > 0
