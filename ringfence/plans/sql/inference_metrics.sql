WITH s AS (
  SELECT least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability IS NOT NULL
)
SELECT count(*) AS total_predictions,
       count(*) FILTER (WHERE score > 50) AS fraud_predictions,
       count(*) - count(*) FILTER (WHERE score > 50) AS legit_predictions,
       round((count(*) FILTER (WHERE score > 50))::DOUBLE / greatest(count(*), 1), 4) AS fraud_rate,
       round(coalesce(sum(score), 0)::DOUBLE / greatest(count(*), 1), 2) AS avg_fraud_score
FROM s
