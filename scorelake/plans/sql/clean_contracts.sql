SELECT tiers_client, trim(ie_affaire) AS ie_affaire, trim(periode_trt) AS periode_trt, try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS date_trt_extr,
  CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END AS mt_init_brut, CASE WHEN regexp_full_match(trim(mt_init_net), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_net) AS DOUBLE) END AS mt_init_net, CASE WHEN regexp_full_match(trim(mt_cap_rest), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_cap_rest) AS DOUBLE) END AS mt_cap_rest,
  CASE WHEN regexp_full_match(trim(mt_interets), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_interets) AS DOUBLE) END AS mt_interets, CASE WHEN regexp_full_match(trim(mt_encours_ctx), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_encours_ctx) AS DOUBLE) END AS mt_encours_ctx, CASE WHEN regexp_full_match(trim(mt_apport_ttc), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_apport_ttc) AS DOUBLE) END AS mt_apport_ttc,
  CASE WHEN regexp_full_match(trim(mt_vr), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_vr) AS DOUBLE) END AS mt_vr, CASE WHEN regexp_full_match(trim(mt_dg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_dg) AS DOUBLE) END AS mt_dg, CASE WHEN regexp_full_match(trim(montant_bien_ttc), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(montant_bien_ttc) AS DOUBLE) END AS montant_bien_ttc, CASE WHEN regexp_full_match(trim(mt_rachat_part), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_rachat_part) AS DOUBLE) END AS mt_rachat_part,
  CASE WHEN regexp_full_match(trim(mt_rachat_tot), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_rachat_tot) AS DOUBLE) END AS mt_rachat_tot, CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END AS nb_impaye, CASE WHEN regexp_full_match(trim(nb_impaye_regle), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye_regle) AS DOUBLE) END AS nb_impaye_regle,
  CASE WHEN regexp_full_match(trim(solde_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(solde_impaye) AS DOUBLE) END AS solde_impaye, CASE WHEN regexp_full_match(trim(taux_credit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(taux_credit) AS DOUBLE) END AS taux_credit, CASE WHEN regexp_full_match(trim(mensualite), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite) AS DOUBLE) END AS mensualite,
  CASE WHEN regexp_full_match(trim(mensualite_av_der), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite_av_der) AS DOUBLE) END AS mensualite_av_der, CASE WHEN regexp_full_match(trim(duree_initiale), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(duree_initiale) AS DOUBLE) END AS duree_initiale, CASE WHEN regexp_full_match(trim(duree_actuelle), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(duree_actuelle) AS DOUBLE) END AS duree_actuelle,
  CASE WHEN regexp_full_match(trim(nbr_ech_rest), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nbr_ech_rest) AS DOUBLE) END AS nbr_ech_rest, CASE WHEN regexp_full_match(trim(differe), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(differe) AS DOUBLE) END AS differe,
  trim(produit_wfs) AS produit_wfs, trim(canal_prov) AS canal_prov, trim(type_prel_actuel) AS type_prel_actuel,
  trim(type_prel_init) AS type_prel_init, trim(type_bien) AS type_bien, trim(marque_bien) AS marque_bien,
  trim(modele_bien) AS modele_bien, trim(code_reseau) AS code_reseau, trim(modif_affaire) AS modif_affaire,
  try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S') AS date_mep, try_strptime(nullif(trim(date_entree_ctx), ''), '%d%b%Y:%H:%M:%S') AS date_entree_ctx, try_strptime(nullif(trim(date_ech_init), ''), '%d%b%Y:%H:%M:%S') AS date_ech_init,
  try_strptime(nullif(trim(date_ech_reel), ''), '%d%b%Y:%H:%M:%S') AS date_ech_reel, try_strptime(nullif(trim(date_modif_affaire), ''), '%d%b%Y:%H:%M:%S') AS date_modif_affaire
FROM credit_contracts
WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false)
