WITH p AS (SELECT * FROM customer_profiles WHERE tiers_client IS NOT NULL
             AND trim(periode_trt) IN ('012025','022025','032025','042025','052025','062025','072025','082025','092025','102025')),
l AS (SELECT unnest(['csp_mkt', 'type_client', 'civilite_client', 'prem_produit', 'dernier_evt', 'canal_ent_relation']) AS column_name,
             unnest([csp_mkt, type_client, civilite_client, prem_produit, dernier_evt, canal_ent_relation]) AS v FROM p),
c AS (SELECT column_name, coalesce(nullif(trim(v), ''), 'INCONNU') AS level, count(*) AS n_train FROM l GROUP BY 1, 2)
SELECT column_name, level, CAST(n_train AS BIGINT) AS n_train,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, level) - 1 AS INTEGER) AS level_index
FROM c
