WITH v AS (
SELECT 'customer_profiles' AS table_name, 'age_client' AS column_name, r, nullif(trim(age_client), '') AS x, CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END AS n, 18 AS lo, 100 AS hi
  FROM (SELECT *, row_number() OVER () AS r FROM customer_profiles)
  UNION ALL SELECT 'customer_profiles' AS table_name, 'revenu_mensuel' AS column_name, r, nullif(trim(revenu_mensuel), '') AS x, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS n, 1 AS lo, 100000 AS hi
  FROM (SELECT *, row_number() OVER () AS r FROM customer_profiles)
  UNION ALL SELECT 'credit_contracts' AS table_name, 'taux_credit' AS column_name, r, nullif(trim(taux_credit), '') AS x, CASE WHEN regexp_full_match(trim(taux_credit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(taux_credit) AS DOUBLE) END AS n, 0 AS lo, 50 AS hi
  FROM (SELECT *, row_number() OVER () AS r FROM credit_contracts)
  UNION ALL SELECT 'credit_contracts' AS table_name, 'mt_init_brut' AS column_name, r, nullif(trim(mt_init_brut), '') AS x, CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END AS n, 1000 AS lo, 500000 AS hi
  FROM (SELECT *, row_number() OVER () AS r FROM credit_contracts)
  UNION ALL SELECT 'credit_contracts' AS table_name, 'mensualite' AS column_name, r, nullif(trim(mensualite), '') AS x, CASE WHEN regexp_full_match(trim(mensualite), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite) AS DOUBLE) END AS n, 100 AS lo, 20000 AS hi
  FROM (SELECT *, row_number() OVER () AS r FROM credit_contracts)
),
j AS (SELECT *, x IS NOT NULL AND (n IS NULL OR n NOT BETWEEN lo AND hi) AS bad FROM v),
q AS (SELECT table_name, count(*) AS n_quarantined FROM (SELECT DISTINCT table_name, r FROM j WHERE bad) GROUP BY 1)
SELECT table_name, column_name, count(*) FILTER (WHERE x IS NULL) AS n_missing,
       count(*) FILTER (WHERE x IS NOT NULL AND n IS NULL) AS n_unreadable,
       count(*) FILTER (WHERE n IS NOT NULL AND bad) AS n_outside, count(*) FILTER (WHERE n IS NOT NULL AND NOT bad) AS n_plausible,
       coalesce(any_value(n_quarantined), 0) AS n_quarantined
FROM j LEFT JOIN q USING (table_name) GROUP BY 1, 2
