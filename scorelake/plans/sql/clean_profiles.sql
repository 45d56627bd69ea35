SELECT tiers_client, id_tiers_siebel, trim(periode_trt) AS periode_trt, try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS date_trt_extr,
  CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END AS age_client, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS revenu_mensuel, CASE WHEN regexp_full_match(trim(nbr_enfant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_enfant) AS DOUBLE) END AS nbr_enfant,
  CASE WHEN regexp_full_match(trim(charges_clie), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(charges_clie) AS DOUBLE) END AS charges_clie, CASE WHEN regexp_full_match(trim(mensualite_loyer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_loyer) AS DOUBLE) END AS mensualite_loyer,
  CAST(CASE upper(trim(flag_eligible_md)) WHEN 'O' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS flag_eligible_md,
  trim(csp_mkt) AS csp_mkt, trim(secteur_activite) AS secteur_activite, trim(civilite_client) AS civilite_client,
  trim(prem_produit) AS prem_produit, trim(canal_ent_relation) AS canal_ent_relation, trim(type_client) AS type_client,
  trim(activite_profession) AS activite_profession, trim(dernier_evt) AS dernier_evt,
  trim(type_prel_prioritaire) AS type_prel_prioritaire,
  try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S') AS date_ent_relation, try_strptime(nullif(trim(date_dernier_evt), ''), '%d%b%Y:%H:%M:%S') AS date_dernier_evt, try_strptime(nullif(trim(date_embauche), ''), '%d%b%Y:%H:%M:%S') AS date_embauche
FROM customer_profiles
WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S'), false)
