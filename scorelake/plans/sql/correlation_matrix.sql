WITH p AS (SELECT CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END AS age_client, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS revenu_mensuel, CASE WHEN regexp_full_match(trim(nbr_enfant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_enfant) AS DOUBLE) END AS nbr_enfant,
                  CASE WHEN regexp_full_match(trim(charges_clie), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(charges_clie) AS DOUBLE) END AS charges_clie, CASE WHEN regexp_full_match(trim(mensualite_loyer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_loyer) AS DOUBLE) END AS mensualite_loyer
           FROM customer_profiles WHERE tiers_client IS NOT NULL),
l AS (SELECT unnest(['age_client','revenu_mensuel','nbr_enfant','charges_clie','mensualite_loyer']) AS col_a,
             unnest([age_client, revenu_mensuel, nbr_enfant, charges_clie, mensualite_loyer]) AS a,
             age_client, revenu_mensuel, nbr_enfant, charges_clie, mensualite_loyer FROM p),
ll AS (SELECT col_a, a, unnest(['age_client','revenu_mensuel','nbr_enfant','charges_clie','mensualite_loyer']) AS col_b,
              unnest([age_client, revenu_mensuel, nbr_enfant, charges_clie, mensualite_loyer]) AS b FROM l),
s AS (SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n_pairs,
             stddev_samp(a) FILTER (WHERE b IS NOT NULL) AS sa, stddev_samp(b) FILTER (WHERE a IS NOT NULL) AS sb,
             corr(a, b) AS r FROM ll GROUP BY 1, 2)
SELECT col_a, col_b, CAST(n_pairs AS BIGINT) AS n_pairs,
       CASE WHEN n_pairs >= 2 AND sa > 0 AND sb > 0 THEN CASE WHEN col_a = col_b THEN 1.0 ELSE r END END AS corr
FROM s
