WITH d AS (SELECT DISTINCT * FROM scoring_requests),
p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM d
)
SELECT request_id, received_at, j IS NOT NULL AS is_object,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.age') AS BIGINT) WHEN json_type(j, '$.age') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.age') = 'DOUBLE' THEN CASE WHEN (j->>'$.age')::DOUBLE = floor((j->>'$.age')::DOUBLE) THEN TRY_CAST((j->>'$.age')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.age') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.age')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.age')) AS BIGINT) END END::BIGINT AS age,
         CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN (j->>'$.region') END AS region,
         CASE WHEN json_type(j, '$.employment_type') = 'VARCHAR' THEN (j->>'$.employment_type') END AS employment_type,
         CASE WHEN json_type(j, '$.monthly_income') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.monthly_income') AS DOUBLE) WHEN json_type(j, '$.monthly_income') = 'BOOLEAN' THEN CASE WHEN (j->>'$.monthly_income') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.monthly_income') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.monthly_income')) AS DOUBLE) END::DOUBLE AS monthly_income,
         CASE WHEN json_type(j, '$.previous_applications_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.previous_applications_count') AS BIGINT) WHEN json_type(j, '$.previous_applications_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.previous_applications_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.previous_applications_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.previous_applications_count')::DOUBLE = floor((j->>'$.previous_applications_count')::DOUBLE) THEN TRY_CAST((j->>'$.previous_applications_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.previous_applications_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.previous_applications_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.previous_applications_count')) AS BIGINT) END END::BIGINT AS previous_applications_count,
         CASE WHEN json_type(j, '$.previous_rejections_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.previous_rejections_count') AS BIGINT) WHEN json_type(j, '$.previous_rejections_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.previous_rejections_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.previous_rejections_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.previous_rejections_count')::DOUBLE = floor((j->>'$.previous_rejections_count')::DOUBLE) THEN TRY_CAST((j->>'$.previous_rejections_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.previous_rejections_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.previous_rejections_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.previous_rejections_count')) AS BIGINT) END END::BIGINT AS previous_rejections_count,
         CASE WHEN json_type(j, '$.email_domain') = 'VARCHAR' THEN (j->>'$.email_domain') END AS email_domain,
         CASE WHEN json_type(j, '$.phone_age_days') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.phone_age_days') AS BIGINT) WHEN json_type(j, '$.phone_age_days') = 'BOOLEAN' THEN CASE WHEN (j->>'$.phone_age_days') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.phone_age_days') = 'DOUBLE' THEN CASE WHEN (j->>'$.phone_age_days')::DOUBLE = floor((j->>'$.phone_age_days')::DOUBLE) THEN TRY_CAST((j->>'$.phone_age_days')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.phone_age_days') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.phone_age_days')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.phone_age_days')) AS BIGINT) END END::BIGINT AS phone_age_days,
         CASE WHEN json_type(j, '$.phone_type') = 'VARCHAR' THEN (j->>'$.phone_type') END AS phone_type,
         CASE WHEN json_type(j, '$.requested_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.requested_amount') AS DOUBLE) WHEN json_type(j, '$.requested_amount') = 'BOOLEAN' THEN CASE WHEN (j->>'$.requested_amount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.requested_amount') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.requested_amount')) AS DOUBLE) END::DOUBLE AS requested_amount,
         CASE WHEN json_type(j, '$.loan_term_days') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.loan_term_days') AS BIGINT) WHEN json_type(j, '$.loan_term_days') = 'BOOLEAN' THEN CASE WHEN (j->>'$.loan_term_days') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.loan_term_days') = 'DOUBLE' THEN CASE WHEN (j->>'$.loan_term_days')::DOUBLE = floor((j->>'$.loan_term_days')::DOUBLE) THEN TRY_CAST((j->>'$.loan_term_days')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.loan_term_days') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.loan_term_days')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.loan_term_days')) AS BIGINT) END END::BIGINT AS loan_term_days,
         CASE WHEN json_type(j, '$.loan_type') = 'VARCHAR' THEN (j->>'$.loan_type') END AS loan_type,
         CASE WHEN json_type(j, '$.application_hour') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.application_hour') AS BIGINT) WHEN json_type(j, '$.application_hour') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_hour') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.application_hour') = 'DOUBLE' THEN CASE WHEN (j->>'$.application_hour')::DOUBLE = floor((j->>'$.application_hour')::DOUBLE) THEN TRY_CAST((j->>'$.application_hour')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.application_hour') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.application_hour')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.application_hour')) AS BIGINT) END END::BIGINT AS application_hour,
         CASE WHEN json_type(j, '$.application_weekday') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.application_weekday') AS BIGINT) WHEN json_type(j, '$.application_weekday') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_weekday') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.application_weekday') = 'DOUBLE' THEN CASE WHEN (j->>'$.application_weekday')::DOUBLE = floor((j->>'$.application_weekday')::DOUBLE) THEN TRY_CAST((j->>'$.application_weekday')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.application_weekday') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.application_weekday')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.application_weekday')) AS BIGINT) END END::BIGINT AS application_weekday,
         CASE WHEN json_type(j, '$.device_reuse_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.device_reuse_count') AS BIGINT) WHEN json_type(j, '$.device_reuse_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.device_reuse_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.device_reuse_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.device_reuse_count')::DOUBLE = floor((j->>'$.device_reuse_count')::DOUBLE) THEN TRY_CAST((j->>'$.device_reuse_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.device_reuse_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.device_reuse_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.device_reuse_count')) AS BIGINT) END END::BIGINT AS device_reuse_count,
         CASE WHEN json_type(j, '$.ip_reuse_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.ip_reuse_count') AS BIGINT) WHEN json_type(j, '$.ip_reuse_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.ip_reuse_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.ip_reuse_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.ip_reuse_count')::DOUBLE = floor((j->>'$.ip_reuse_count')::DOUBLE) THEN TRY_CAST((j->>'$.ip_reuse_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.ip_reuse_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.ip_reuse_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.ip_reuse_count')) AS BIGINT) END END::BIGINT AS ip_reuse_count,
         CASE WHEN json_type(j, '$.proxy_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.proxy_flag') AS BIGINT) WHEN json_type(j, '$.proxy_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.proxy_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.proxy_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.proxy_flag')::DOUBLE = floor((j->>'$.proxy_flag')::DOUBLE) THEN TRY_CAST((j->>'$.proxy_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.proxy_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.proxy_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.proxy_flag')) AS BIGINT) END END::BIGINT AS proxy_flag,
         CASE WHEN json_type(j, '$.vpn_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.vpn_flag') AS BIGINT) WHEN json_type(j, '$.vpn_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.vpn_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.vpn_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.vpn_flag')::DOUBLE = floor((j->>'$.vpn_flag')::DOUBLE) THEN TRY_CAST((j->>'$.vpn_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.vpn_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.vpn_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.vpn_flag')) AS BIGINT) END END::BIGINT AS vpn_flag,
         CASE WHEN json_type(j, '$.tor_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.tor_flag') AS BIGINT) WHEN json_type(j, '$.tor_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.tor_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.tor_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.tor_flag')::DOUBLE = floor((j->>'$.tor_flag')::DOUBLE) THEN TRY_CAST((j->>'$.tor_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.tor_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.tor_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.tor_flag')) AS BIGINT) END END::BIGINT AS tor_flag,
         CASE WHEN json_type(j, '$.browser_type') = 'VARCHAR' THEN (j->>'$.browser_type') END AS browser_type,
         CASE WHEN json_type(j, '$.os_type') = 'VARCHAR' THEN (j->>'$.os_type') END AS os_type,
         CASE WHEN json_type(j, '$.time_to_fill_application_sec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.time_to_fill_application_sec') AS BIGINT) WHEN json_type(j, '$.time_to_fill_application_sec') = 'BOOLEAN' THEN CASE WHEN (j->>'$.time_to_fill_application_sec') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.time_to_fill_application_sec') = 'DOUBLE' THEN CASE WHEN (j->>'$.time_to_fill_application_sec')::DOUBLE = floor((j->>'$.time_to_fill_application_sec')::DOUBLE) THEN TRY_CAST((j->>'$.time_to_fill_application_sec')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.time_to_fill_application_sec') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.time_to_fill_application_sec')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.time_to_fill_application_sec')) AS BIGINT) END END::BIGINT AS time_to_fill_application_sec,
         CASE WHEN json_type(j, '$.number_of_corrections') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.number_of_corrections') AS BIGINT) WHEN json_type(j, '$.number_of_corrections') = 'BOOLEAN' THEN CASE WHEN (j->>'$.number_of_corrections') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.number_of_corrections') = 'DOUBLE' THEN CASE WHEN (j->>'$.number_of_corrections')::DOUBLE = floor((j->>'$.number_of_corrections')::DOUBLE) THEN TRY_CAST((j->>'$.number_of_corrections')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.number_of_corrections') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.number_of_corrections')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.number_of_corrections')) AS BIGINT) END END::BIGINT AS number_of_corrections,
         CASE WHEN json_type(j, '$.copy_paste_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.copy_paste_ratio') AS DOUBLE) WHEN json_type(j, '$.copy_paste_ratio') = 'BOOLEAN' THEN CASE WHEN (j->>'$.copy_paste_ratio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.copy_paste_ratio') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.copy_paste_ratio')) AS DOUBLE) END::DOUBLE AS copy_paste_ratio,
         CASE WHEN json_type(j, '$.typing_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.typing_speed') AS DOUBLE) WHEN json_type(j, '$.typing_speed') = 'BOOLEAN' THEN CASE WHEN (j->>'$.typing_speed') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.typing_speed') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.typing_speed')) AS DOUBLE) END::DOUBLE AS typing_speed,
         CASE WHEN json_type(j, '$.night_application_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.night_application_flag') AS BIGINT) WHEN json_type(j, '$.night_application_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.night_application_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.night_application_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.night_application_flag')::DOUBLE = floor((j->>'$.night_application_flag')::DOUBLE) THEN TRY_CAST((j->>'$.night_application_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.night_application_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.night_application_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.night_application_flag')) AS BIGINT) END END::BIGINT AS night_application_flag,
         CASE WHEN json_type(j, '$.weekend_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.weekend_flag') AS BIGINT) WHEN json_type(j, '$.weekend_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.weekend_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.weekend_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.weekend_flag')::DOUBLE = floor((j->>'$.weekend_flag')::DOUBLE) THEN TRY_CAST((j->>'$.weekend_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.weekend_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.weekend_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.weekend_flag')) AS BIGINT) END END::BIGINT AS weekend_flag,
         CASE WHEN json_type(j, '$.multiple_applications_last_1h') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.multiple_applications_last_1h') AS BIGINT) WHEN json_type(j, '$.multiple_applications_last_1h') = 'BOOLEAN' THEN CASE WHEN (j->>'$.multiple_applications_last_1h') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.multiple_applications_last_1h') = 'DOUBLE' THEN CASE WHEN (j->>'$.multiple_applications_last_1h')::DOUBLE = floor((j->>'$.multiple_applications_last_1h')::DOUBLE) THEN TRY_CAST((j->>'$.multiple_applications_last_1h')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.multiple_applications_last_1h') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.multiple_applications_last_1h')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.multiple_applications_last_1h')) AS BIGINT) END END::BIGINT AS multiple_applications_last_1h,
         CASE WHEN json_type(j, '$.multiple_applications_last_24h') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.multiple_applications_last_24h') AS BIGINT) WHEN json_type(j, '$.multiple_applications_last_24h') = 'BOOLEAN' THEN CASE WHEN (j->>'$.multiple_applications_last_24h') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.multiple_applications_last_24h') = 'DOUBLE' THEN CASE WHEN (j->>'$.multiple_applications_last_24h')::DOUBLE = floor((j->>'$.multiple_applications_last_24h')::DOUBLE) THEN TRY_CAST((j->>'$.multiple_applications_last_24h')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.multiple_applications_last_24h') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.multiple_applications_last_24h')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.multiple_applications_last_24h')) AS BIGINT) END END::BIGINT AS multiple_applications_last_24h,
         CASE WHEN json_type(j, '$.shared_device_with_other_iin_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.shared_device_with_other_iin_count') AS BIGINT) WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.shared_device_with_other_iin_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.shared_device_with_other_iin_count')::DOUBLE = floor((j->>'$.shared_device_with_other_iin_count')::DOUBLE) THEN TRY_CAST((j->>'$.shared_device_with_other_iin_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.shared_device_with_other_iin_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.shared_device_with_other_iin_count')) AS BIGINT) END END::BIGINT AS shared_device_with_other_iin_count,
         CASE WHEN json_type(j, '$.shared_ip_with_other_iin_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.shared_ip_with_other_iin_count') AS BIGINT) WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.shared_ip_with_other_iin_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.shared_ip_with_other_iin_count')::DOUBLE = floor((j->>'$.shared_ip_with_other_iin_count')::DOUBLE) THEN TRY_CAST((j->>'$.shared_ip_with_other_iin_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.shared_ip_with_other_iin_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.shared_ip_with_other_iin_count')) AS BIGINT) END END::BIGINT AS shared_ip_with_other_iin_count,
         CASE WHEN json_type(j, '$.cluster_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_id') AS BIGINT) WHEN json_type(j, '$.cluster_id') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_id') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_id') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_id')::DOUBLE = floor((j->>'$.cluster_id')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_id')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_id') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_id')) AS BIGINT) END END::BIGINT AS cluster_id,
         CASE WHEN json_type(j, '$.cluster_size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_size') AS BIGINT) WHEN json_type(j, '$.cluster_size') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_size') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_size') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_size')::DOUBLE = floor((j->>'$.cluster_size')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_size')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_size') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_size')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_size')) AS BIGINT) END END::BIGINT AS cluster_size,
         CASE WHEN json_type(j, '$.cluster_fraud_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.cluster_fraud_ratio') AS DOUBLE) WHEN json_type(j, '$.cluster_fraud_ratio') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_fraud_ratio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.cluster_fraud_ratio') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.cluster_fraud_ratio')) AS DOUBLE) END::DOUBLE AS cluster_fraud_ratio,
         CASE WHEN json_type(j, '$.age_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.age_income_zscore') AS DOUBLE) WHEN json_type(j, '$.age_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.age_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.age_income_zscore')) AS DOUBLE) END::DOUBLE AS age_income_zscore,
         CASE WHEN json_type(j, '$.region_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.region_income_zscore') AS DOUBLE) WHEN json_type(j, '$.region_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.region_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.region_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.region_income_zscore')) AS DOUBLE) END::DOUBLE AS region_income_zscore,
         CASE WHEN json_type(j, '$.application_velocity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.application_velocity_score') AS DOUBLE) WHEN json_type(j, '$.application_velocity_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_velocity_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.application_velocity_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.application_velocity_score')) AS DOUBLE) END::DOUBLE AS application_velocity_score,
         CASE WHEN json_type(j, '$.anomaly_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.anomaly_score') AS DOUBLE) WHEN json_type(j, '$.anomaly_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.anomaly_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.anomaly_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.anomaly_score')) AS DOUBLE) END::DOUBLE AS anomaly_score
FROM p
