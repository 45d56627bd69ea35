WITH ev AS (SELECT tiers_client, max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS ever_label
            FROM subscription_flags WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
            GROUP BY 1),
p AS (SELECT DISTINCT tiers_client, coalesce(nullif(trim(csp_mkt), ''), 'INCONNU') AS category
      FROM customer_profiles WHERE tiers_client IS NOT NULL),
j AS (SELECT p.*, ev.ever_label FROM p JOIN ev USING (tiers_client) WHERE ev.ever_label IS NOT NULL),
t AS (SELECT count(DISTINCT tiers_client) FILTER (WHERE ever_label = 0) AS t0,
             count(DISTINCT tiers_client) FILTER (WHERE ever_label = 1) AS t1 FROM j)
SELECT category,
  CASE WHEN t.t0 > 0 THEN round(100.0 * count(DISTINCT tiers_client) FILTER (WHERE ever_label = 0) / t.t0, 2) END AS pct_class0,
  CASE WHEN t.t1 > 0 THEN round(100.0 * count(DISTINCT tiers_client) FILTER (WHERE ever_label = 1) / t.t1, 2) END AS pct_class1
FROM j, t GROUP BY category, t.t0, t.t1
