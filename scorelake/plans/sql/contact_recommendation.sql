WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
e AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges FROM sc),
d AS (SELECT tiers_client, CAST(1 + len(list_filter(e.edges, lambda x: x < score)) AS INTEGER) AS decile FROM sc, e)
SELECT tiers_client, decile,
  CASE WHEN decile = 10 THEN 'top_priority' WHEN decile = 9 THEN 'contact' WHEN decile = 8 THEN 'contact_if_budget'
       WHEN decile IN (6, 7) THEN 'borderline' WHEN decile IN (4, 5) THEN 'unlikely' ELSE 'do_not_contact' END AS recommendation
FROM d
