WITH t AS (
  SELECT id_tiers_siebel, trim(agence_creation) AS agence, trim(num_affaire) AS affaire, upper(trim(categorie)) AS cat,
         upper(trim(sous_categorie)) AS sc, upper(trim(statut_demande)) AS st, upper(trim(canal)) AS canal,
         try_strptime(nullif(trim(date_creation), ''), '%d%b%Y:%H:%M:%S') AS created, try_strptime(nullif(trim(date_fin), ''), '%d%b%Y:%H:%M:%S') AS ended, try_strptime(nullif(trim(date_fin_theorique), ''), '%d%b%Y:%H:%M:%S') AS due, try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS cutoff
  FROM service_requests WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O'
),
k AS (SELECT *, trunc((epoch(cutoff) - epoch(created)) / 86400.0) AS age FROM t WHERE NOT coalesce(cutoff < created, false))
SELECT id_tiers_siebel, CAST(count(*) AS BIGINT) AS nb_sav, CAST(count(DISTINCT agence) AS BIGINT) AS nb_agences,
  CAST(count(DISTINCT affaire) AS BIGINT) AS nb_affaires,
  CAST(max(CASE WHEN cat LIKE '%RECOUVREMENT%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_recouvrement,
  CAST(max(CASE WHEN cat LIKE '%MAIN%LEVEE%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_main_levee,
  CAST(max(CASE WHEN cat LIKE '%MODIFICATION%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_modification,
  CAST(max(CASE WHEN cat LIKE '%FIDELISATION%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_fidelisation,
  CAST(max(CASE WHEN sc LIKE '%OPPOSITION%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_opposition,
  CAST(max(CASE WHEN sc LIKE '%CLOTURE%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_cloture,
  CAST(max(CASE WHEN sc LIKE '%CHANGEMENT%BANQUE%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_changement_banque,
  CAST(max(CASE WHEN sc LIKE '%SITUATION%CREDIT%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_situation_credit,
  CAST(max(CASE WHEN sc LIKE '%MAIN%LEVEE%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_main_levee_auto,
  CAST(max(CASE WHEN sc LIKE '%ATTESTATION%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_attestation_fin,
  CAST(max(CASE WHEN sc LIKE '%REPORT%ECHEANCE%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_report_echeance,
  CAST(max(CASE WHEN st IN ('OUVERTE','EN COURS','EN ATTENTE','INITIEE','EN_COURS_TRAITEMENT','EN_ATTENTE_COMPLEMENT') THEN 1 ELSE 0 END) AS INTEGER) AS flag_sav_actif,
  CAST(max(CASE WHEN st IN ('CLOTUREE','TRAITEE','TRAITE_AVEC_FORCAGE') THEN 1 ELSE 0 END) AS INTEGER) AS flag_sav_cloture,
  CAST(max(CASE WHEN st IN ('ANNULEE','REJETEE','EN_ECHEC','DOUBLON') THEN 1 ELSE 0 END) AS INTEGER) AS flag_sav_annule,
  CAST(max(CASE WHEN canal LIKE '%TEL%' THEN 1 ELSE 0 END) AS INTEGER) AS flag_canal_tel,
  min(created) AS date_premier_sav, max(created) AS date_dernier_sav,
  avg(age) FILTER (WHERE ended IS NOT NULL) AS moy_duree_traitement,
  CAST(count(*) FILTER (WHERE ended IS NULL) AS BIGINT) AS nb_sav_non_clotures,
  CAST(count(*) FILTER (WHERE due IS NULL) AS BIGINT) AS nb_sav_sans_delai,
  avg(age) AS moy_delai_extraction
FROM k GROUP BY id_tiers_siebel
