WITH s AS (
  SELECT (scored_at AT TIME ZONE 'UTC')::DATE AS day,
         least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability IS NOT NULL
)
SELECT day, count(*) AS total_predictions,
       count(*) FILTER (WHERE score > 50) AS fraud_predictions,
       count(*) - count(*) FILTER (WHERE score > 50) AS legit_predictions,
       round((count(*) FILTER (WHERE score > 50))::DOUBLE / count(*), 4) AS fraud_rate,
       round(sum(score)::DOUBLE / count(*), 2) AS avg_fraud_score,
       MAP {'0-20': count(*) FILTER (WHERE score <= 20),
            '21-50': count(*) FILTER (WHERE score BETWEEN 21 AND 50),
            '51-80': count(*) FILTER (WHERE score BETWEEN 51 AND 80),
            '81-100': count(*) FILTER (WHERE score >= 81)} AS score_distribution
FROM s GROUP BY day
