WITH l AS (
  SELECT DISTINCT tiers_client, trim(periode_trt) AS periode_trt,
         try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS cutoff,
         CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END AS label
  FROM subscription_flags WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL
),
obs AS (
  SELECT 'rows' AS check_name, count(*) AS observed, CAST(NULL AS BIGINT) AS expected FROM l
  UNION ALL SELECT 'positives', count(*) FILTER (WHERE label = 1), NULL FROM l
  UNION ALL SELECT 'duplicate_keys', (SELECT count(*) FROM (SELECT 1 FROM l GROUP BY tiers_client, periode_trt HAVING count(*) > 1)), 0
  UNION ALL SELECT 'periods', count(DISTINCT periode_trt), 13 FROM l
)
SELECT check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN expected IS NULL THEN NULL ELSE observed = expected END AS passed
FROM obs
