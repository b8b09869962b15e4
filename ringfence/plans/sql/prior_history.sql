WITH d AS (
  SELECT DISTINCT application_id, ts, national_id,
         CASE WHEN lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'rejected'
              THEN 1 ELSE 0 END AS rej
  FROM application_log
)
SELECT application_id,
       (row_number() OVER w - 1)::BIGINT AS previous_applications_count,
       coalesce(sum(rej) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS previous_rejections_count
FROM d
WINDOW w AS (PARTITION BY national_id ORDER BY ts, application_id)
