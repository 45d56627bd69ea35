WITH ev AS (SELECT tiers_client, max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS ever_label
            FROM subscription_flags WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
            GROUP BY 1),
b AS (SELECT DISTINCT tiers_client, id_tiers_siebel FROM customer_profiles WHERE tiers_client IS NOT NULL AND id_tiers_siebel IS NOT NULL),
r AS (SELECT id_tiers_siebel, max(CASE WHEN upper(categorie) LIKE '%PRET%' THEN 1 ELSE 0 END) AS pret,
             max(CASE WHEN upper(sous_categorie) LIKE '%SIMULATION%' THEN 1 ELSE 0 END) AS simu
      FROM info_requests WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O' GROUP BY 1),
cu AS (SELECT b.tiers_client, max(pret) AS pret, max(simu) AS simu FROM b JOIN r USING (id_tiers_siebel) GROUP BY 1)
SELECT ev.ever_label, CAST(count(*) AS BIGINT) AS n_customers, round(100.0 * sum(pret) / count(*), 2) AS pct_pret,
       round(100.0 * sum(simu) / count(*), 2) AS pct_simulation
FROM cu JOIN ev USING (tiers_client) WHERE ev.ever_label IS NOT NULL GROUP BY 1
