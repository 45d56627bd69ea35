WITH {common}
SELECT periode_trt, CAST(count(*) AS BIGINT) AS spine_rows, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives
FROM spine GROUP BY periode_trt
