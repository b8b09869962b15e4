WITH d AS (
  SELECT DISTINCT application_id, monthly_income AS x,
         CASE WHEN age > 17 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1
              WHEN age > 35 AND age <= 45 THEN 2 WHEN age > 45 AND age <= 55 THEN 3
              WHEN age > 55 AND age <= 71 THEN 4 END AS g
  FROM loan_applications
), s AS (SELECT g, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM d WHERE g IS NOT NULL GROUP BY g)
SELECT d.application_id,
       CASE WHEN s.n >= 2 THEN round_even((d.x - s.m) / (s.sd + 1e-9) * 1000, 0) / 1000 END AS age_income_zscore
FROM d LEFT JOIN s ON d.g = s.g
