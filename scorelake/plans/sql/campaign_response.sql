WITH {common},
r AS (SELECT * FROM spine WHERE label IS NOT NULL AND periode_trt <> '012026'),
c AS (SELECT id_tier, nullif(trim(rtc), '') AS rtc, try_strptime(nullif(trim(periode_j), ''), '%d%b%Y:%H:%M:%S') AS ts FROM marketing_contacts),
hit AS (SELECT DISTINCT r.tiers_client, r.periode_trt, r.label, c.rtc FROM r JOIN c ON c.id_tier = r.tiers_client
        WHERE c.rtc IS NOT NULL AND c.ts < r.cutoff AND c.ts >= r.cutoff - INTERVAL 720 HOUR),
miss AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS k FROM r
         WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.tiers_client = r.tiers_client AND hit.periode_trt = r.periode_trt)),
o AS (SELECT rtc, count(*) AS n, count(*) FILTER (WHERE label = 1) AS k FROM hit GROUP BY 1 UNION ALL SELECT '(none)', n, k FROM miss)
SELECT o.rtc, CAST(o.n AS BIGINT) AS n_reached, CAST(o.k AS BIGINT) AS n_subscribed, o.k / nullif(o.n, 0) AS response_rate,
       o.k / nullif(o.n, 0) - miss.k / nullif(miss.n, 0) AS uplift
FROM o, miss
