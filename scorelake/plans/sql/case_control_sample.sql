WITH ev AS (SELECT tiers_client, max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS ever_label
            FROM subscription_flags WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
            GROUP BY 1)
SELECT tiers_client, ever_label FROM ev WHERE ever_label = 1
UNION ALL
SELECT tiers_client, ever_label FROM (SELECT * FROM ev WHERE ever_label = 0 ORDER BY md5('42|' || tiers_client), tiers_client LIMIT 5000)
