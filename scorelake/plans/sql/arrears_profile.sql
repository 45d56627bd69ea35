WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END AS u,
         CASE WHEN regexp_full_match(trim(solde_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(solde_impaye) AS DOUBLE) END AS s,
         try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS cutoff,
         try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S') AS mep
  FROM credit_contracts WHERE tiers_client IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE u = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE u > 0) AS BIGINT) AS n_positive, CAST(count(*) FILTER (WHERE u >= 3) AS BIGINT) AS n_3plus,
       CASE WHEN count(u) > 0 THEN round(100.0 * count(*) FILTER (WHERE u > 0) / count(u), 2) END AS pct_in_arrears,
       max(u) AS max_nb_impaye, max(s) AS max_solde_impaye
FROM c WHERE mep IS NULL OR cutoff IS NULL OR cutoff >= mep
