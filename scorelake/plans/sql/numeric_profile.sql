WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END AS mt_init_brut,
         CASE WHEN regexp_full_match(trim(mt_cap_rest), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_cap_rest) AS DOUBLE) END AS mt_cap_rest,
         CASE WHEN regexp_full_match(trim(taux_credit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(taux_credit) AS DOUBLE) END AS taux_credit,
         CASE WHEN regexp_full_match(trim(mensualite), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite) AS DOUBLE) END AS mensualite,
         CASE WHEN regexp_full_match(trim(duree_initiale), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(duree_initiale) AS DOUBLE) END AS duree_initiale,
         CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END AS nb_impaye,
         try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS cutoff,
         try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S') AS mep
  FROM credit_contracts WHERE tiers_client IS NOT NULL
),
k AS (SELECT * FROM c WHERE NOT coalesce(cutoff < mep, false)),
l AS (SELECT unnest(['mt_init_brut', 'mt_cap_rest', 'taux_credit', 'mensualite', 'duree_initiale', 'nb_impaye']) AS column_name,
             unnest([mt_init_brut, mt_cap_rest, taux_credit, mensualite, duree_initiale, nb_impaye]) AS v FROM k)
SELECT column_name, CAST(count(v) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
       min(v) AS min, max(v) AS max, sum(v) AS total, avg(v) AS mean, stddev_samp(v) AS std,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM l GROUP BY column_name
