WITH l AS (
  SELECT tiers_client,
         CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END AS label
  FROM subscription_flags
  WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
)
SELECT tiers_client FROM l GROUP BY tiers_client
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) = 0
