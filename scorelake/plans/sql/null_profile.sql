WITH l AS (
  SELECT unnest(['tiers_client','id_tiers_siebel','periode_trt','date_trt_extr','age_client','revenu_mensuel','nbr_enfant',
                 'charges_clie','mensualite_loyer','flag_eligible_md','csp_mkt','secteur_activite','civilite_client',
                 'prem_produit','canal_ent_relation','type_client','activite_profession','dernier_evt',
                 'type_prel_prioritaire','date_ent_relation','date_dernier_evt','date_embauche']) AS column_name,
         unnest([tiers_client,id_tiers_siebel,periode_trt,date_trt_extr,age_client,revenu_mensuel,nbr_enfant,
                 charges_clie,mensualite_loyer,flag_eligible_md,csp_mkt,secteur_activite,civilite_client,
                 prem_produit,canal_ent_relation,type_client,activite_profession,dernier_evt,
                 type_prel_prioritaire,date_ent_relation,date_dernier_evt,date_embauche]) AS v
  FROM customer_profiles),
m AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS n_missing, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT column_name, n_missing, round(100.0 * n_missing / n, 2) AS pct_missing FROM m)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, pct_missing,
       CASE WHEN pct_missing > 50 THEN 'high' WHEN pct_missing > 20 THEN 'medium' ELSE 'low' END AS band,
       CAST(row_number() OVER (ORDER BY pct_missing DESC, column_name) AS INTEGER) AS rank_no
FROM p
