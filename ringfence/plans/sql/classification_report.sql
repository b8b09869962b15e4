WITH r AS (
  SELECT probability AS p, is_fraud AS y
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE probability IS NOT NULL AND is_fraud IS NOT NULL
), c AS (
  SELECT (count(*) FILTER (WHERE p >= 0.5 AND y = 1))::DOUBLE AS tp,
         (count(*) FILTER (WHERE p >= 0.5 AND y = 0))::DOUBLE AS fp,
         (count(*) FILTER (WHERE p < 0.5 AND y = 1))::DOUBLE AS fn,
         (count(*) FILTER (WHERE p < 0.5 AND y = 0))::DOUBLE AS tn
  FROM r
), k AS (
  SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0, tn + fp AS s0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tp + fn AS s1,
         tp + fp + fn + tn AS n, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc
  FROM c
)
SELECT 'legit' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0::BIGINT AS support FROM k
UNION ALL SELECT 'fraud', p1, r1, f1, s1::BIGINT FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM k
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n::BIGINT FROM k
