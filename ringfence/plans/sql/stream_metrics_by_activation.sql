WITH act AS (
  SELECT activation_id, model_version, activated_at,
         lead(activated_at) OVER (ORDER BY activated_at, activation_id) AS replaced_at
  FROM model_activations
), s AS (
  SELECT p.scored_at, least(greatest(round_even(p.probability * 100, 0), 0), 100)::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log) p WHERE probability IS NOT NULL
), j AS (
  SELECT act.activation_id, s.score FROM s JOIN act
    ON s.scored_at >= act.activated_at AND (act.replaced_at IS NULL OR s.scored_at < act.replaced_at)
), a AS (
  SELECT activation_id, count(*) AS t, count(*) FILTER (WHERE score > 50) AS f, sum(score) AS ss
  FROM j GROUP BY activation_id
)
SELECT act.activation_id, act.model_version, coalesce(t, 0) AS total_predictions,
       coalesce(f, 0) AS fraud_predictions, coalesce(t - f, 0) AS legit_predictions,
       round(coalesce(f, 0) / greatest(coalesce(t, 0), 1), 4) AS fraud_rate,
       round(coalesce(ss, 0) / greatest(coalesce(t, 0), 1), 2) AS avg_fraud_score
FROM act LEFT JOIN a ON act.activation_id = a.activation_id
