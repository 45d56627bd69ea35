-- Shared definitions: parsed spine (one row per customer and month) and
-- parsed contacts.
spine AS (
  SELECT tiers_client, trim(periode_trt) AS periode_trt,
         max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS label,
         max(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S')) AS cutoff
  FROM subscription_flags
  WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL
  GROUP BY 1, 2
),
contacts AS (
  SELECT id_tier AS tiers_client, try_strptime(nullif(trim(periode_j), ''), '%d%b%Y:%H:%M:%S') AS ts
  FROM marketing_contacts WHERE id_tier IS NOT NULL
),
scores AS (
  SELECT s.tiers_client, s.periode_trt, s.label, s.cutoff,
         round(count(c.ts) / (count(c.ts) + 1.0), 4) AS score
  FROM spine s LEFT JOIN contacts c ON c.tiers_client = s.tiers_client AND c.ts < s.cutoff
  GROUP BY 1, 2, 3, 4
)
