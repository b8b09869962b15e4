WITH s AS (
  SELECT least(greatest(round_even(probability * 100, 0), 0), 100)::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability IS NOT NULL
), a AS (
  SELECT count(*) AS t, count(*) FILTER (WHERE score > 50) AS f, coalesce(sum(score), 0) AS ss,
         count(*) FILTER (WHERE score BETWEEN 0 AND 20) AS b0, count(*) FILTER (WHERE score BETWEEN 21 AND 50) AS b1,
         count(*) FILTER (WHERE score BETWEEN 51 AND 80) AS b2, count(*) FILTER (WHERE score BETWEEN 81 AND 100) AS b3
  FROM s
)
SELECT t AS total_predictions, f AS fraud_predictions, t - f AS legit_predictions,
       round(f / greatest(t, 1), 4) AS fraud_rate, round(ss / greatest(t, 1), 2) AS avg_fraud_score,
       MAP {'0-20': b0, '21-50': b1, '51-80': b2, '81-100': b3} AS score_distribution
FROM a
