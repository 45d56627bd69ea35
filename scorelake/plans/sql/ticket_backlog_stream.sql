WITH v AS (
  SELECT id_tiers_siebel, trim(id_demande) AS ticket,
         coalesce(try_strptime(nullif(trim(date_trt_extr), ''), '%d%b%Y:%H:%M:%S'), TIMESTAMP '0001-01-01 00:00:00') AS snap,
         try_strptime(nullif(trim(date_fin), ''), '%d%b%Y:%H:%M:%S') IS NULL AS is_open
  FROM service_requests WHERE id_tiers_siebel IS NOT NULL AND trim(flag_copie) = 'O'
),
l AS (SELECT *, max(snap) OVER (PARTITION BY ticket) AS latest FROM v),
t AS (SELECT ticket, max(CASE WHEN is_open THEN 1 ELSE 0 END) AS open FROM l WHERE snap = latest GROUP BY 1),
k AS (SELECT DISTINCT id_tiers_siebel, ticket FROM l WHERE snap = latest)
SELECT k.id_tiers_siebel, CAST(count(DISTINCT k.ticket) AS BIGINT) AS n_tickets,
       CAST(count(DISTINCT CASE WHEN t.open = 1 THEN k.ticket END) AS BIGINT) AS n_open
FROM k JOIN t ON t.ticket IS NOT DISTINCT FROM k.ticket GROUP BY 1
