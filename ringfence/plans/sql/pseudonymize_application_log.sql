SELECT DISTINCT application_id, ts,
       substr(sha256(national_id), 1, 16) AS iin_hash,
       substr(sha256(device_id), 1, 16) AS device_id_hash,
       substr(sha256(ip_address), 1, 16) AS ip_address_hash,
       status, channel
FROM application_log
