SELECT tiers_client, trim(periode_trt) AS periode_trt,
       try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') AS date_trt_extr,
       CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END AS flag_transfo,
       CASE WHEN trim(periode_trt) = '012026' THEN 1 ELSE 0 END AS is_prediction_period
FROM subscription_flags
WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL
