WITH served AS (
  SELECT model_version, scored_at::DATE AS day,
         least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE model_version IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
), expected AS (
  SELECT model_version, least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER AS score
  FROM (SELECT DISTINCT * FROM training_scores)
  WHERE model_version IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
), buckets AS (
  SELECT * FROM (VALUES (0, 20), (21, 50), (51, 80), (81, 100)) AS t(low, high)
), served_shares AS (
  SELECT model_version, day, low, greatest(0.0001, count(*) FILTER (score BETWEEN low AND high) / count(*)) AS a
  FROM served, buckets GROUP BY ALL
), expected_shares AS (
  SELECT model_version, low, greatest(0.0001, count(*) FILTER (score BETWEEN low AND high) / count(*)) AS b
  FROM expected, buckets GROUP BY ALL
), moved AS (
  SELECT model_version, day, sum((a - b) * ln(a / b)) AS psi
  FROM served_shares JOIN expected_shares USING (model_version, low) GROUP BY ALL
), sizes AS (
  SELECT model_version, day, count(*) AS predictions FROM served GROUP BY ALL
), expected_sizes AS (
  SELECT model_version, count(*) AS training_rows FROM expected GROUP BY ALL
)
SELECT model_version, day, predictions, coalesce(training_rows, 0) AS training_rows, psi
FROM sizes LEFT JOIN expected_sizes USING (model_version) LEFT JOIN moved USING (model_version, day)
