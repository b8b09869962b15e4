WITH a AS (
  SELECT count(*) FILTER (WHERE is_fraud = 1) AS n_pos, count(*) FILTER (WHERE is_fraud = 0) AS n_neg
  FROM (SELECT DISTINCT * FROM loan_applications)
  WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
)
SELECT n_pos, n_neg, sqrt(n_neg / greatest(n_pos, 1)) AS scale_pos_weight FROM a
