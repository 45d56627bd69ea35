WITH {common},
k AS (SELECT score, sum(label) AS y, count(*) AS n FROM scores WHERE periode_trt = '112025' AND label IS NOT NULL GROUP BY 1),
-- The least-squares rising curve at a score: the highest, over all starts up to it, of the
-- lowest mean label from there to any end at or after it.
means AS (SELECT a.score AS lo, b.score AS hi, sum(k.y) / sum(k.n) AS mean
          FROM k a JOIN k b ON b.score >= a.score JOIN k ON k.score BETWEEN a.score AND b.score GROUP BY 1, 2),
curve AS (SELECT score, max(lowest) AS p FROM (
            SELECT k.score, lo, min(mean) AS lowest FROM k JOIN means ON lo <= k.score AND hi >= k.score GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT tiers_client, score, (SELECT max(score) FROM curve WHERE curve.score <= scores.score) AS lo,
             (SELECT min(score) FROM curve WHERE curve.score >= scores.score) AS hi
      FROM scores WHERE periode_trt = '012026')
SELECT tiers_client, s.score, CASE WHEN lo IS NULL THEN b.p WHEN hi IS NULL OR lo = hi THEN a.p
       ELSE a.p + (b.p - a.p) * (s.score - lo) / (hi - lo) END AS probability
FROM s LEFT JOIN curve a ON a.score = s.lo LEFT JOIN curve b ON b.score = s.hi
