SELECT DISTINCT application_id, ts, national_id, device_id, ip_address, status, channel, ingested_at
FROM application_log
