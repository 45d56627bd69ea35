SELECT DISTINCT tiers_client, id_tiers_siebel
FROM customer_profiles
WHERE tiers_client IS NOT NULL AND id_tiers_siebel IS NOT NULL
