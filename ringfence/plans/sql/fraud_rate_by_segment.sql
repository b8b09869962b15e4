WITH d AS (
  SELECT DISTINCT application_id, is_fraud, loan_type,
         lower(nfc_normalize(regexp_replace(region, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS region_key
  FROM loan_applications
)
SELECT region_key, loan_type, count(*) AS applications, count(*) FILTER (WHERE is_fraud = 1) AS fraud,
       round_even(count(*) FILTER (WHERE is_fraud = 1)::DOUBLE / count(*) * 10000, 0) / 10000 AS fraud_rate
FROM d GROUP BY region_key, loan_type
