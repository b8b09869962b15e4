WITH r AS (
  SELECT probability AS p, is_fraud AS y
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE probability IS NOT NULL AND is_fraud IS NOT NULL
), s AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM r GROUP BY p
), c AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
), t AS (
  SELECT count(*) AS n_rows, count(*) FILTER (WHERE y = 1) AS n_pos FROM r
)
SELECT t.n_rows, t.n_pos,
       CASE WHEN t.n_pos = 0 OR t.n_rows = t.n_pos THEN NULL
            ELSE (SELECT sum(pos * (neg_below + neg / 2.0)) FROM c)::DOUBLE / (t.n_pos::DOUBLE * (t.n_rows - t.n_pos)::DOUBLE) END AS auc_roc
FROM t
