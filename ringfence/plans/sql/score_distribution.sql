WITH s AS (
  SELECT least(100, greatest(0, round_even(100 * probability, 0)))::INTEGER AS score
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability IS NOT NULL
), b AS (
  SELECT * FROM (VALUES ('0-20', 0, 20), ('21-50', 21, 50), ('51-80', 51, 80), ('81-100', 81, 100)) AS t(bucket, lo, hi)
)
SELECT b.bucket, count(s.score) AS predictions
FROM b LEFT JOIN s ON s.score BETWEEN b.lo AND b.hi
GROUP BY b.bucket
