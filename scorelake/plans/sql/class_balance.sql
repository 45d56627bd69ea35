WITH {common},
l AS (SELECT * FROM spine WHERE label IS NOT NULL),
per AS (
  SELECT periode_trt, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         count(DISTINCT tiers_client) AS customers FROM l GROUP BY 1
  UNION ALL
  SELECT 'ALL', count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0), count(DISTINCT tiers_client) FROM l
)
SELECT periode_trt, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       round(100.0 * positives / (positives + negatives), 4) AS pct_positive,
       CASE WHEN positives > 0 THEN negatives * 1.0 / positives END AS imbalance,
       CAST(customers AS BIGINT) AS customers
FROM per
