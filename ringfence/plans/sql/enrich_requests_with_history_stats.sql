WITH d AS (SELECT DISTINCT * FROM scoring_requests),
p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM d
), r AS (
  SELECT request_id, CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.age') AS BIGINT) WHEN json_type(j, '$.age') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.age') = 'DOUBLE' THEN CASE WHEN (j->>'$.age')::DOUBLE = floor((j->>'$.age')::DOUBLE) THEN TRY_CAST((j->>'$.age')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.age') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.age')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.age')) AS BIGINT) END END::BIGINT AS age, CASE WHEN json_type(j, '$.monthly_income') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.monthly_income') AS DOUBLE) WHEN json_type(j, '$.monthly_income') = 'BOOLEAN' THEN CASE WHEN (j->>'$.monthly_income') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.monthly_income') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.monthly_income')) AS DOUBLE) END::DOUBLE AS income, CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN (j->>'$.region') END AS region
  FROM p WHERE j IS NOT NULL
), h AS (
  SELECT DISTINCT application_id, monthly_income AS x, CASE WHEN age > 17 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1 WHEN age > 35 AND age <= 45 THEN 2 WHEN age > 45 AND age <= 55 THEN 3 WHEN age > 55 AND age <= 71 THEN 4 END AS g, lower(nfc_normalize(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS k
  FROM loan_applications
), bs AS (SELECT g, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM h WHERE g IS NOT NULL GROUP BY g),
rs AS (SELECT k, count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM h WHERE k IS NOT NULL GROUP BY k),
q AS (SELECT request_id, income, CASE WHEN age > 17 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1 WHEN age > 35 AND age <= 45 THEN 2 WHEN age > 45 AND age <= 55 THEN 3 WHEN age > 55 AND age <= 71 THEN 4 END AS g, lower(nfc_normalize(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS k FROM r
      WHERE age IS NOT NULL AND income IS NOT NULL)
SELECT q.request_id,
       CASE WHEN bs.n >= 2 THEN round_even((q.income - bs.m) / (bs.sd + 1e-9) * 1000, 0) / 1000 END AS age_income_zscore,
       CASE WHEN rs.n >= 2 THEN round_even((q.income - rs.m) / (rs.sd + 1e-9) * 1000, 0) / 1000 END AS region_income_zscore
FROM q LEFT JOIN bs ON q.g = bs.g LEFT JOIN rs ON q.k = rs.k
