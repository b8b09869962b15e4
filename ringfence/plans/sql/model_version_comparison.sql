WITH r AS (
  SELECT model_version AS v, probability AS p, is_fraud AS y
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE probability IS NOT NULL AND is_fraud IS NOT NULL AND model_version IS NOT NULL
), s AS (
  SELECT v, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM r GROUP BY v, p
), c AS (
  SELECT v, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY v ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(pos) OVER (PARTITION BY v ORDER BY p DESC) AS cum_pos,
         sum(pos + neg) OVER (PARTITION BY v ORDER BY p DESC) AS cum_n
  FROM s
), a AS (
  SELECT v, sum(pos) AS P, sum(neg) AS N, sum(pos * (neg_below + neg / 2.0)) AS auc_s,
         sum(pos * cum_pos::DOUBLE / cum_n) AS ap_s
  FROM c GROUP BY v
), l AS (
  SELECT v, avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, pow(2, -52)), 1 - pow(2, -52)))
                     ELSE -ln(1 - least(greatest(p, pow(2, -52)), 1 - pow(2, -52))) END) AS log_loss
  FROM r GROUP BY v
)
SELECT a.v AS model_version, (a.P + a.N)::BIGINT AS predictions, a.P::BIGINT AS positives,
       CASE WHEN a.P = 0 OR a.N = 0 THEN NULL ELSE a.auc_s::DOUBLE / (a.P::DOUBLE * a.N::DOUBLE) END AS auc_roc,
       CASE WHEN a.P = 0 THEN NULL ELSE a.ap_s / a.P END AS average_precision,
       l.log_loss
FROM a JOIN l USING (v)
