WITH c AS (
  SELECT 'subscription_flags' AS table_name, count(*) AS row_count FROM subscription_flags
  UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
  UNION ALL SELECT 'credit_contracts', count(*) FROM credit_contracts
  UNION ALL SELECT 'marketing_contacts', count(*) FROM marketing_contacts
  UNION ALL SELECT 'service_requests', count(*) FROM service_requests
  UNION ALL SELECT 'complaint_tickets', count(*) FROM complaint_tickets
  UNION ALL SELECT 'info_requests', count(*) FROM info_requests
  UNION ALL SELECT 'subscriber_outcomes', count(*) FROM subscriber_outcomes
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM c
