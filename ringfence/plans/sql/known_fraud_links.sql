WITH a AS (
  SELECT DISTINCT application_id, submitted_at, loaded_at, is_fraud, iin_hash, device_id_hash, ip_address_hash
  FROM loan_applications
), applicant AS (
  SELECT a.application_id, count(o.application_id) AS applicant_known,
         count(*) FILTER (o.is_fraud = 1) AS applicant_known_fraud
  FROM a LEFT JOIN a AS o ON o.iin_hash = a.iin_hash AND o.application_id <> a.application_id
       AND o.loaded_at < a.submitted_at
  GROUP BY a.application_id
), device AS (
  SELECT a.application_id, count(o.application_id) AS device_known,
         count(*) FILTER (o.is_fraud = 1) AS device_known_fraud
  FROM a LEFT JOIN a AS o ON o.device_id_hash = a.device_id_hash AND o.application_id <> a.application_id
       AND o.loaded_at < a.submitted_at
  GROUP BY a.application_id
), ip AS (
  SELECT a.application_id, count(o.application_id) AS ip_known,
         count(*) FILTER (o.is_fraud = 1) AS ip_known_fraud
  FROM a LEFT JOIN a AS o ON o.ip_address_hash = a.ip_address_hash AND o.application_id <> a.application_id
       AND o.loaded_at < a.submitted_at
  GROUP BY a.application_id
)
SELECT * FROM applicant JOIN device USING (application_id) JOIN ip USING (application_id)
