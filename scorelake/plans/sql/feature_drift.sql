WITH p AS (
  SELECT *, CASE WHEN trim(periode_trt) = '012026' THEN 's' WHEN regexp_full_match(trim(periode_trt), '(0[1-9]|10)2025') THEN 't' END AS g
  FROM customer_profiles WHERE tiers_client IS NOT NULL
),
n AS (
SELECT 'age_client' AS feature, g, CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END AS x FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'revenu_mensuel' AS feature, g, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS x FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'nbr_enfant' AS feature, g, CASE WHEN regexp_full_match(trim(nbr_enfant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_enfant) AS DOUBLE) END AS x FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'charges_clie' AS feature, g, CASE WHEN regexp_full_match(trim(charges_clie), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(charges_clie) AS DOUBLE) END AS x FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'mensualite_loyer' AS feature, g, CASE WHEN regexp_full_match(trim(mensualite_loyer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_loyer) AS DOUBLE) END AS x FROM p WHERE g IS NOT NULL
),
e AS (SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FILTER (WHERE g = 't') AS edges FROM n GROUP BY 1),
b AS (
  SELECT feature, g, CASE WHEN x IS NOT NULL THEN CAST(len(list_filter(edges, lambda q: q < x)) AS VARCHAR) END AS bin FROM n JOIN e USING (feature)
  UNION ALL SELECT 'csp_mkt', g, nullif(trim(csp_mkt), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'secteur_activite', g, nullif(trim(secteur_activite), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'civilite_client', g, nullif(trim(civilite_client), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'prem_produit', g, nullif(trim(prem_produit), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'canal_ent_relation', g, nullif(trim(canal_ent_relation), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'type_client', g, nullif(trim(type_client), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'activite_profession', g, nullif(trim(activite_profession), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'dernier_evt', g, nullif(trim(dernier_evt), '') FROM p WHERE g IS NOT NULL
  UNION ALL SELECT 'type_prel_prioritaire', g, nullif(trim(type_prel_prioritaire), '') FROM p WHERE g IS NOT NULL
),
a AS (SELECT feature, count(*) FILTER (WHERE g = 't') AS all_t, count(*) FILTER (WHERE g = 's') AS all_s FROM b GROUP BY 1),
c AS (SELECT feature, bin, all_t, all_s, count(*) FILTER (WHERE g = 't') AS nt, count(*) FILTER (WHERE g = 's') AS ns
      FROM b JOIN a USING (feature) GROUP BY 1, 2, 3, 4),
h AS (SELECT *, greatest(nt / all_t, 0.0001) AS t, greatest(ns / all_s, 0.0001) AS s FROM c)
SELECT feature, coalesce(sum(nt) FILTER (WHERE bin IS NULL), 0) / any_value(all_t) AS null_rate_train,
       coalesce(sum(ns) FILTER (WHERE bin IS NULL), 0) / any_value(all_s) AS null_rate_score, sum((s - t) * ln(s / t)) AS psi
FROM h GROUP BY 1
