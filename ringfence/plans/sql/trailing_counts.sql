WITH d AS (SELECT DISTINCT application_id, ts, national_id FROM application_log)
SELECT a.application_id,
       count(b.application_id) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 HOUR) AS multiple_applications_last_1h,
       count(b.application_id) AS multiple_applications_last_24h
FROM d a LEFT JOIN d b
  ON a.national_id = b.national_id AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
GROUP BY a.application_id
