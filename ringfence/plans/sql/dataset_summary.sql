WITH a AS (
  SELECT count(*) AS t, count(*) FILTER (WHERE is_fraud = 1) AS f
  FROM (SELECT DISTINCT * FROM loan_applications)
)
SELECT t AS total_rows, f AS fraud_rows, t - f AS legit_rows,
       CASE WHEN t > 0 THEN round_even(100.0 * f / t * 10, 0) / 10 ELSE 0.0 END AS fraud_pct,
       CASE WHEN t > 0 THEN round_even(100.0 * (t - f) / t * 10, 0) / 10 ELSE 0.0 END AS legit_pct,
       (SELECT count(*) FROM (DESCRIBE loan_applications))::INTEGER AS n_columns
FROM a
