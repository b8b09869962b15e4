WITH r AS (
  SELECT probability AS p, is_fraud AS y
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE probability IS NOT NULL AND is_fraud IS NOT NULL
), g AS (
  SELECT i, 0.05::DOUBLE + i::DOUBLE * ((0.05::DOUBLE + 0.01::DOUBLE) - 0.05::DOUBLE) AS t
  FROM range(90) AS s(i)
), c AS (
  SELECT g.t,
         count(*) FILTER (WHERE r.p >= g.t AND r.y = 1) AS tp,
         count(*) FILTER (WHERE r.p >= g.t AND r.y = 0) AS fp,
         count(*) FILTER (WHERE r.p < g.t AND r.y = 1) AS fn
  FROM g LEFT JOIN r ON TRUE
  GROUP BY g.t
), f AS (
  SELECT t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
                 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
  FROM c
), best AS (
  SELECT t, f1 FROM f ORDER BY f1 DESC, t ASC LIMIT 1
)
SELECT CASE WHEN f1 > 0 THEN t ELSE 0.5 END AS threshold,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM best
