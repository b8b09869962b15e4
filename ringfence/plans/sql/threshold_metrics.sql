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
)
SELECT round(coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0), 4) AS accuracy,
       round(coalesce(tp / nullif(tp + fp, 0), 0), 4) AS precision,
       round(coalesce(tp / nullif(tp + fn, 0), 0), 4) AS recall,
       round(coalesce(tn / nullif(tn + fp, 0), 0), 4) AS specificity,
       round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 4) AS f1_score,
       round(coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0), 4) AS mcc
FROM c
