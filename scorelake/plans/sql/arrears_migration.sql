WITH m AS (
  SELECT trim(ie_affaire) AS contract, CAST(try_strptime('01' || trim(periode_trt), '%d%m%Y') AS DATE) AS month,
         max(CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END) AS n
  FROM credit_contracts
  WHERE tiers_client IS NOT NULL AND trim(ie_affaire) <> '' AND regexp_full_match(trim(periode_trt), '(0[1-9]|1[0-2])[0-9]{4}')
  GROUP BY 1, 2
),
b AS (SELECT contract, month, CASE WHEN n IS NULL THEN 'unknown' WHEN n < 1 THEN '0' WHEN n < 2 THEN '1' WHEN n < 3 THEN '2' ELSE '3+' END AS bucket FROM m),
moves AS (SELECT strftime(b.month, '%m%Y') AS periode_trt, b.bucket AS from_bucket, coalesce(n.bucket, 'gone') AS to_bucket
          FROM b LEFT JOIN b n ON n.contract = b.contract AND n.month = b.month + INTERVAL 1 MONTH
          WHERE year(b.month) = 2025)
SELECT periode_trt, from_bucket, to_bucket, count(*) AS n_contracts,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY periode_trt, from_bucket), 2) AS pct
FROM moves GROUP BY 1, 2, 3
