WITH {common},
sc AS (SELECT tiers_client, score FROM scores WHERE periode_trt = '012026'),
e AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS edges FROM sc),
d AS (SELECT tiers_client, 1 + len(list_filter(e.edges, lambda x: x < score)) AS decile FROM sc, e),
o AS (SELECT DISTINCT trim(tiers_client) AS tiers_client FROM subscriber_outcomes
      WHERE periode_souscription = '022026' AND tiers_client IS NOT NULL),
per AS (SELECT decile, count(*) AS n_scored, count(o.tiers_client) AS n_found FROM d LEFT JOIN o USING (tiers_client) GROUP BY 1),
all_d AS (SELECT CAST(x AS INTEGER) AS decile FROM range(1, 11) t(x)),
j AS (SELECT a.decile, coalesce(n_scored, 0) AS n_scored, coalesce(n_found, 0) AS n_found FROM all_d a LEFT JOIN per USING (decile))
SELECT decile, CAST(n_scored AS BIGINT) AS n_scored, CAST(n_found AS BIGINT) AS n_found,
       CASE WHEN sum(n_found) OVER () > 0 THEN round(100.0 * n_found / sum(n_found) OVER (), 2) END AS pct_of_found
FROM j
