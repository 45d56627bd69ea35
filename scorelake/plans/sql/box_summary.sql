WITH {common},
c AS (SELECT tiers_client, trim(periode_trt) AS periode_trt, CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END AS v FROM credit_contracts
      WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false)),
j AS (SELECT s.label, c.v FROM c JOIN spine s USING (tiers_client, periode_trt) WHERE c.v IS NOT NULL AND s.label IS NOT NULL),
q AS (SELECT label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             avg(v) AS mean, count(*) AS n FROM j GROUP BY 1)
SELECT q.label, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.mean,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM j JOIN q USING (label) GROUP BY q.label, q.n, q.q1, q.median, q.q3, q.mean
