SELECT tiers_client,
       max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS ever_label,
       CAST(count(DISTINCT trim(periode_trt)) AS BIGINT) AS n_periods
FROM subscription_flags
WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
GROUP BY tiers_client
