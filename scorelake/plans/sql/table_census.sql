SELECT 'subscription_flags' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 4 AS n_columns, CAST(count(DISTINCT tiers_client) AS BIGINT) AS n_distinct_keys, CAST(count(*) FILTER (WHERE tiers_client IS NULL) AS BIGINT) AS n_null_keys FROM subscription_flags
UNION ALL SELECT 'customer_profiles', count(*), 22, count(DISTINCT tiers_client), count(*) FILTER (WHERE tiers_client IS NULL) FROM customer_profiles
UNION ALL SELECT 'credit_contracts', count(*), 39, count(DISTINCT tiers_client), count(*) FILTER (WHERE tiers_client IS NULL) FROM credit_contracts
UNION ALL SELECT 'marketing_contacts', count(*), 12, count(DISTINCT id_tier), count(*) FILTER (WHERE id_tier IS NULL) FROM marketing_contacts
UNION ALL SELECT 'service_requests', count(*), 17, count(DISTINCT id_demande), count(*) FILTER (WHERE id_demande IS NULL) FROM service_requests
UNION ALL SELECT 'complaint_tickets', count(*), 16, count(DISTINCT id_demande), count(*) FILTER (WHERE id_demande IS NULL) FROM complaint_tickets
UNION ALL SELECT 'info_requests', count(*), 11, count(DISTINCT id_demande), count(*) FILTER (WHERE id_demande IS NULL) FROM info_requests
