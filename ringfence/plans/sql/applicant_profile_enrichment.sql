WITH a AS (SELECT DISTINCT application_id, iin_hash FROM loan_applications),
k AS (
  SELECT substr(sha256(replace(replace(national_id, ' ', ''), '-', '')), 1, 16) AS key,
         applicant_id, birth_date,
         regexp_replace(home_region, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS home_region,
         row_number() OVER (PARTITION BY substr(sha256(replace(replace(national_id, ' ', ''), '-', '')), 1, 16)
                            ORDER BY registered_at, applicant_id) AS rk
  FROM applicants
)
SELECT a.application_id, k.applicant_id, k.birth_date, k.home_region, k.key IS NOT NULL AS matched
FROM a LEFT JOIN (SELECT * FROM k WHERE rk = 1) k ON a.iin_hash = k.key
