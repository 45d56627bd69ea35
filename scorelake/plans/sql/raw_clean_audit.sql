WITH c AS (
  SELECT 'subscription_flags' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE tiers_client IS NOT NULL AND periode_trt IS NOT NULL) AS rows_after FROM subscription_flags
  UNION ALL SELECT 'customer_profiles', count(*),
         count(*) FILTER (WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_ent_relation), ''), '%d%b%Y:%H:%M:%S'), false)) FROM customer_profiles
  UNION ALL SELECT 'credit_contracts', count(*),
         count(*) FILTER (WHERE tiers_client IS NOT NULL AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_mep), ''), '%d%b%Y:%H:%M:%S'), false)) FROM credit_contracts
  UNION ALL SELECT 'marketing_contacts', count(*), count(*) FILTER (WHERE id_tier IS NOT NULL) FROM marketing_contacts
  UNION ALL SELECT 'service_requests', count(*), count(*) FILTER (WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O'
         AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_creation), ''), '%d%b%Y:%H:%M:%S'), false)) FROM service_requests
  UNION ALL SELECT 'complaint_tickets', count(*), count(*) FILTER (WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O'
         AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_creation), ''), '%d%b%Y:%H:%M:%S'), false)) FROM complaint_tickets
  UNION ALL SELECT 'info_requests', count(*), count(*) FILTER (WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O'
         AND NOT coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S') < try_strptime(nullif(trim(date_creation), ''), '%d%b%Y:%H:%M:%S'), false)) FROM info_requests
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after AS BIGINT) AS rows_removed FROM c
