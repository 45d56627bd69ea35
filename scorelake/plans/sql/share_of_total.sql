WITH {common}
SELECT periode_trt, CAST(count(*) AS BIGINT) AS n_rows,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_of_total
FROM spine GROUP BY periode_trt
