WITH d AS (SELECT DISTINCT * FROM prediction_log),
s AS (
  SELECT prediction_id,
         CASE WHEN probability IS NULL THEN NULL
              ELSE least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER END AS fraud_score
  FROM d
)
SELECT prediction_id, fraud_score,
       CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score <= 20 THEN 'low'
            WHEN fraud_score <= 50 THEN 'medium' WHEN fraud_score <= 80 THEN 'high'
            ELSE 'critical' END AS risk_level
FROM s
