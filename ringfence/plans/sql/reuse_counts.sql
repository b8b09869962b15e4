WITH d AS (SELECT DISTINCT application_id, ts, device_id, ip_address FROM application_log)
SELECT application_id,
       CASE WHEN device_id IS NULL THEN NULL
            ELSE row_number() OVER (PARTITION BY device_id ORDER BY ts, application_id) END AS device_reuse_count,
       CASE WHEN ip_address IS NULL THEN NULL
            ELSE row_number() OVER (PARTITION BY ip_address ORDER BY ts, application_id) END AS ip_reuse_count
FROM d
