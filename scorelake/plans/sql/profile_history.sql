WITH m AS (
  SELECT tiers_client, CAST(try_strptime('01' || trim(periode_trt), '%d%m%Y') AS DATE) AS month, nullif(trim(id_tiers_siebel), '') AS a,
         nullif(trim(csp_mkt), '') AS b, nullif(trim(secteur_activite), '') AS c, try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS ts
  FROM customer_profiles WHERE tiers_client IS NOT NULL AND regexp_full_match(trim(periode_trt), '(0[1-9]|1[0-2])[0-9]{4}')
),
one AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY tiers_client, month ORDER BY ts DESC NULLS LAST, a NULLS LAST, b NULLS LAST, c NULLS LAST) = 1),
-- A month starts a version if no earlier month, or the last one before it has another state.
s AS (SELECT *, NOT EXISTS (
        SELECT 1 FROM one p WHERE p.tiers_client = one.tiers_client
          AND p.month = (SELECT max(month) FROM one q WHERE q.tiers_client = one.tiers_client AND q.month < one.month)
          AND p.a IS NOT DISTINCT FROM one.a AND p.b IS NOT DISTINCT FROM one.b AND p.c IS NOT DISTINCT FROM one.c) AS starts
      FROM one),
v AS (SELECT tiers_client, month AS valid_from, a, b, c,
             (SELECT min(n.month) FROM s n WHERE n.starts AND n.tiers_client = s.tiers_client AND n.month > s.month) AS valid_to
      FROM s WHERE starts)
SELECT tiers_client, valid_from, valid_to, a AS id_tiers_siebel, b AS csp_mkt, c AS secteur_activite,
       (SELECT count(*) FROM one WHERE one.tiers_client = v.tiers_client AND one.month >= valid_from
          AND (valid_to IS NULL OR one.month < valid_to)) AS n_months
FROM v
