WITH p AS (SELECT CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END AS age_client, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS revenu_mensuel, CASE WHEN regexp_full_match(trim(nbr_enfant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_enfant) AS DOUBLE) END AS nbr_enfant,
                  CASE WHEN regexp_full_match(trim(charges_clie), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(charges_clie) AS DOUBLE) END AS charges_clie, CASE WHEN regexp_full_match(trim(mensualite_loyer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_loyer) AS DOUBLE) END AS mensualite_loyer
           FROM customer_profiles WHERE tiers_client IS NOT NULL
             AND trim(periode_trt) IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025')),
l AS (SELECT unnest(['age_client', 'revenu_mensuel', 'nbr_enfant', 'charges_clie', 'mensualite_loyer']) AS column_name,
             unnest([age_client, revenu_mensuel, nbr_enfant, charges_clie, mensualite_loyer]) AS v FROM p)
SELECT column_name, coalesce(quantile_cont(v, 0.5), 0.0) AS fill_value,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_missing_train
FROM l GROUP BY 1
