WITH {common},
ev AS (SELECT tiers_client, score, label FROM scores WHERE periode_trt = '122025' AND label IS NOT NULL)
SELECT tiers_client, score, label,
       CAST(row_number() OVER (ORDER BY score DESC, tiers_client) AS BIGINT) AS rank_no,
       CAST(sum(label) OVER (ORDER BY score DESC, tiers_client ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_positives,
       sum(score) OVER (ORDER BY score DESC, tiers_client ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_score
FROM ev
