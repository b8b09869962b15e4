WITH d AS (SELECT DISTINCT application_id, ts, national_id, device_id, ip_address FROM application_log),
f AS (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY device_id, national_id ORDER BY ts, application_id) = 1 THEN 1 ELSE 0 END AS new_dev,
         CASE WHEN row_number() OVER (PARTITION BY ip_address, national_id ORDER BY ts, application_id) = 1 THEN 1 ELSE 0 END AS new_ip
  FROM d
)
SELECT application_id,
       CASE WHEN device_id IS NULL THEN NULL
            ELSE sum(new_dev) OVER (PARTITION BY device_id ORDER BY ts, application_id ROWS UNBOUNDED PRECEDING) - 1 END::BIGINT
         AS shared_device_with_other_iin_count,
       CASE WHEN ip_address IS NULL THEN NULL
            ELSE sum(new_ip) OVER (PARTITION BY ip_address ORDER BY ts, application_id ROWS UNBOUNDED PRECEDING) - 1 END::BIGINT
         AS shared_ip_with_other_iin_count
FROM f
