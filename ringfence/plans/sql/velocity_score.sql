WITH d AS (
  SELECT application_id,
         2 * multiple_applications_last_1h + 0.5 * multiple_applications_last_24h
           + (1800 - least(greatest(time_to_fill_application_sec, 0), 1800)) / 180 AS v
  FROM (SELECT DISTINCT * FROM loan_applications)
), b AS (SELECT min(v) AS lo, max(v) AS hi FROM d)
SELECT application_id,
       round_even(((v - lo) / (hi - lo + 1e-9) * 9 + 1) * 10, 0) / 10 AS application_velocity_score
FROM d, b
