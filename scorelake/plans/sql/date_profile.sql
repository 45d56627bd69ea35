WITH d AS (SELECT try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S') AS d FROM customer_profiles WHERE tiers_client IS NOT NULL)
SELECT min(d) AS earliest, max(d) AS latest, CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS n_null,
       avg(date_sub('year', d, TIMESTAMP '2026-01-01 00:00:00')) AS mean_years
FROM d
