WITH d AS (
  SELECT DISTINCT application_id, monthly_income AS x,
         lower(nfc_normalize(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS g
  FROM loan_applications
), s AS (SELECT g, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM d WHERE g IS NOT NULL GROUP BY g)
SELECT d.application_id,
       CASE WHEN s.n >= 2 THEN round_even((d.x - s.m) / (s.sd + 1e-9) * 1000, 0) / 1000 END AS region_income_zscore
FROM d LEFT JOIN s ON d.g = s.g
