WITH {common},
ev AS (SELECT score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL),
th AS (SELECT unnest([0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.50]::DOUBLE[]) AS threshold),
m AS (SELECT threshold, count(ev.score) FILTER (WHERE score >= threshold) AS n_targeted,
             count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE score < threshold AND label = 1) AS fn
      FROM th LEFT JOIN ev ON true GROUP BY threshold),
q AS (SELECT threshold, n_targeted, CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0 END AS recall FROM m)
SELECT threshold, CAST(n_targeted AS BIGINT) AS n_targeted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM q
