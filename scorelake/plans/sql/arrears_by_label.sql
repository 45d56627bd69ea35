WITH ev AS (SELECT tiers_client, max(CASE WHEN regexp_full_match(trim(flag_transfo), '[+-]?[0-9]+') THEN CAST(trim(flag_transfo) AS INTEGER) END) AS ever_label
            FROM subscription_flags WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL AND trim(periode_trt) <> '012026'
            GROUP BY 1),
c AS (SELECT DISTINCT tiers_client, least(CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END, 10) AS u FROM credit_contracts
      WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false) AND CASE WHEN regexp_full_match(trim(nb_impaye), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(nb_impaye) AS DOUBLE) END IS NOT NULL)
SELECT ev.ever_label, CAST(count(*) AS BIGINT) AS n_pairs,
       round(100.0 * count(*) FILTER (WHERE u > 0) / count(*), 2) AS pct_positive, avg(u) AS mean_capped
FROM c JOIN ev USING (tiers_client) WHERE ev.ever_label IS NOT NULL GROUP BY 1
