WITH d AS (
  SELECT DISTINCT application_id, ts, national_id, device_id, ip_address,
         CASE WHEN lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'rejected'
              THEN 1 ELSE 0 END AS rej
  FROM application_log
), t AS (
  SELECT a.application_id,
         count(b.application_id) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 HOUR) AS h1,
         count(b.application_id) AS h24
  FROM d a LEFT JOIN d b
    ON a.national_id = b.national_id AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
  GROUP BY a.application_id
), f AS (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY device_id, national_id ORDER BY ts, application_id) = 1 THEN 1 ELSE 0 END AS new_dev,
         CASE WHEN row_number() OVER (PARTITION BY ip_address, national_id ORDER BY ts, application_id) = 1 THEN 1 ELSE 0 END AS new_ip
  FROM d
), w AS (
  SELECT application_id, ts, national_id, device_id, ip_address,
         CASE WHEN device_id IS NULL THEN NULL
              ELSE row_number() OVER (PARTITION BY device_id ORDER BY ts, application_id) END AS dev_n,
         CASE WHEN ip_address IS NULL THEN NULL
              ELSE row_number() OVER (PARTITION BY ip_address ORDER BY ts, application_id) END AS ip_n,
         CASE WHEN device_id IS NULL THEN NULL
              ELSE sum(new_dev) OVER (PARTITION BY device_id ORDER BY ts, application_id ROWS UNBOUNDED PRECEDING) - 1 END AS dev_s,
         CASE WHEN ip_address IS NULL THEN NULL
              ELSE sum(new_ip) OVER (PARTITION BY ip_address ORDER BY ts, application_id ROWS UNBOUNDED PRECEDING) - 1 END AS ip_s,
         row_number() OVER (PARTITION BY national_id ORDER BY ts, application_id) - 1 AS prev_n,
         coalesce(sum(rej) OVER (PARTITION BY national_id ORDER BY ts, application_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_r
  FROM f
)
SELECT w.application_id, w.ts,
       substr(sha256(national_id), 1, 16) AS iin_hash,
       substr(sha256(device_id), 1, 16) AS device_id_hash,
       substr(sha256(ip_address), 1, 16) AS ip_address_hash,
       t.h1 AS multiple_applications_last_1h, t.h24 AS multiple_applications_last_24h,
       dev_n::BIGINT AS device_reuse_count, ip_n::BIGINT AS ip_reuse_count,
       dev_s::BIGINT AS shared_device_with_other_iin_count, ip_s::BIGINT AS shared_ip_with_other_iin_count,
       prev_n::BIGINT AS previous_applications_count, prev_r::BIGINT AS previous_rejections_count
FROM w JOIN t USING (application_id)
