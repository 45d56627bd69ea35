WITH p AS (SELECT * FROM customer_profiles WHERE tiers_client IS NOT NULL),
num AS (
  SELECT unnest(['age_client','revenu_mensuel','nbr_enfant','charges_clie','mensualite_loyer','flag_eligible_md']) AS column_name,
         unnest([CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END IS NULL, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END IS NULL, CASE WHEN regexp_full_match(trim(nbr_enfant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_enfant) AS DOUBLE) END IS NULL, CASE WHEN regexp_full_match(trim(charges_clie), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(charges_clie) AS DOUBLE) END IS NULL,
                 CASE WHEN regexp_full_match(trim(mensualite_loyer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_loyer) AS DOUBLE) END IS NULL, upper(trim(flag_eligible_md)) NOT IN ('O', 'N') OR flag_eligible_md IS NULL]) AS is_null
  FROM p),
txt AS (
  SELECT unnest(['date_trt_extr','csp_mkt','secteur_activite','civilite_client','prem_produit','canal_ent_relation','type_client',
                 'activite_profession','dernier_evt','type_prel_prioritaire','date_ent_relation','date_dernier_evt','date_embauche']) AS column_name,
         unnest([try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') IS NULL, csp_mkt IS NULL, secteur_activite IS NULL, civilite_client IS NULL, prem_produit IS NULL,
                 canal_ent_relation IS NULL, type_client IS NULL, activite_profession IS NULL, dernier_evt IS NULL,
                 type_prel_prioritaire IS NULL, try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S') IS NULL, try_strptime(nullif(trim(date_dernier_evt), ''), '%d%b%Y:%H:%M:%S') IS NULL, try_strptime(nullif(trim(date_embauche), ''), '%d%b%Y:%H:%M:%S') IS NULL]) AS is_null
  FROM p)
SELECT column_name, CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS n_null, true AS is_numeric FROM num
GROUP BY 1 HAVING count(*) FILTER (WHERE is_null) > 0
UNION ALL
SELECT column_name, CAST(count(*) FILTER (WHERE is_null) AS BIGINT), false FROM txt GROUP BY 1
