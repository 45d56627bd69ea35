WITH c AS (
  SELECT trim(produit_wfs) AS produit_wfs,
         try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS cutoff,
         try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S') AS mep
  FROM credit_contracts WHERE tiers_client IS NOT NULL
),
k AS (SELECT produit_wfs FROM c WHERE NOT coalesce(cutoff < mep, false)),
f AS (SELECT produit_wfs, count(*) AS n_rows, round(100.0 * count(*) / (SELECT count(*) FROM k), 2) AS share_pct
      FROM k GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, produit_wfs ASC NULLS LAST) AS rank_no FROM f)
SELECT CAST(rank_no AS INTEGER) AS rank_no, produit_wfs, CAST(n_rows AS BIGINT) AS n_rows, share_pct FROM r WHERE rank_no <= 15
