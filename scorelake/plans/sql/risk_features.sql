WITH {common},
p AS (SELECT tiers_client, trim(periode_trt) AS periode_trt, id_tiers_siebel, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END AS income,
             try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S') AS rel,
             row_number() OVER (PARTITION BY tiers_client, trim(periode_trt)
               ORDER BY try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S') DESC NULLS LAST, try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') DESC NULLS LAST, id_tiers_siebel ASC NULLS LAST,
               CASE WHEN regexp_full_match(trim(age_client), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(age_client) AS DOUBLE) END ASC NULLS LAST, CASE WHEN regexp_full_match(trim(revenu_mensuel), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(revenu_mensuel) AS DOUBLE) END ASC NULLS LAST) AS rn
      FROM customer_profiles WHERE tiers_client IS NOT NULL
        AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S'), false)),
c AS (SELECT tiers_client, trim(periode_trt) AS periode_trt, count(*) AS n,
             avg(coalesce(CASE WHEN regexp_full_match(trim(mensualite), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mensualite) AS DOUBLE) END, 0)) AS mens, avg(CASE WHEN regexp_full_match(trim(mt_cap_rest), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_cap_rest) AS DOUBLE) END) AS cap, avg(CASE WHEN regexp_full_match(trim(mt_init_brut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_init_brut) AS DOUBLE) END) AS brut,
             max(CASE WHEN CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END > 0 THEN 1 ELSE 0 END) AS a, max(CASE WHEN CASE WHEN regexp_full_match(trim(mt_encours_ctx), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(mt_encours_ctx) AS DOUBLE) END > 0 THEN 1 ELSE 0 END) AS c
      FROM credit_contracts WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false)
      GROUP BY 1, 2),
r AS (SELECT DISTINCT id_tiers_siebel FROM service_requests
      WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O' AND upper(categorie) LIKE '%RECOUVREMENT%')
SELECT s.tiers_client, s.periode_trt,
  CASE WHEN c.n IS NOT NULL AND p.income IS NOT NULL AND p.income <> 0 THEN round(c.mens / p.income, 4) END AS taux_endettement,
  CAST(coalesce(c.a, 0) + CASE WHEN r.id_tiers_siebel IS NOT NULL THEN 1 ELSE 0 END + coalesce(c.c, 0) AS INTEGER) AS score_risque,
  CASE WHEN c.brut IS NOT NULL AND c.brut <> 0 THEN round(c.cap / c.brut, 4) END AS ratio_remboursement,
  CAST(CASE WHEN date_sub('year', p.rel, s.cutoff) IS NULL THEN NULL WHEN date_sub('year', p.rel, s.cutoff) < 2 THEN 1 ELSE 0 END AS INTEGER) AS flag_nouveau_client
FROM spine s
LEFT JOIN p ON p.tiers_client = s.tiers_client AND p.periode_trt = s.periode_trt AND p.rn = 1
LEFT JOIN c ON c.tiers_client = s.tiers_client AND c.periode_trt = s.periode_trt
LEFT JOIN r ON r.id_tiers_siebel = p.id_tiers_siebel
