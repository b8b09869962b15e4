WITH d AS (SELECT DISTINCT * FROM scoring_requests),
p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM d
), v AS (
  SELECT request_id, j,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.age') AS BIGINT) WHEN json_type(j, '$.age') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.age') = 'DOUBLE' THEN CASE WHEN (j->>'$.age')::DOUBLE = floor((j->>'$.age')::DOUBLE) THEN TRY_CAST((j->>'$.age')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.age') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.age')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.age')) AS BIGINT) END END::BIGINT AS v_age,
         CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN (j->>'$.region') END AS v_region,
         CASE WHEN json_type(j, '$.employment_type') = 'VARCHAR' THEN (j->>'$.employment_type') END AS v_employment_type,
         CASE WHEN json_type(j, '$.monthly_income') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.monthly_income') AS DOUBLE) WHEN json_type(j, '$.monthly_income') = 'BOOLEAN' THEN CASE WHEN (j->>'$.monthly_income') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.monthly_income') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.monthly_income')) AS DOUBLE) END::DOUBLE AS v_monthly_income,
         CASE WHEN json_type(j, '$.previous_applications_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.previous_applications_count') AS BIGINT) WHEN json_type(j, '$.previous_applications_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.previous_applications_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.previous_applications_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.previous_applications_count')::DOUBLE = floor((j->>'$.previous_applications_count')::DOUBLE) THEN TRY_CAST((j->>'$.previous_applications_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.previous_applications_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.previous_applications_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.previous_applications_count')) AS BIGINT) END END::BIGINT AS v_previous_applications_count,
         CASE WHEN json_type(j, '$.previous_rejections_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.previous_rejections_count') AS BIGINT) WHEN json_type(j, '$.previous_rejections_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.previous_rejections_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.previous_rejections_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.previous_rejections_count')::DOUBLE = floor((j->>'$.previous_rejections_count')::DOUBLE) THEN TRY_CAST((j->>'$.previous_rejections_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.previous_rejections_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.previous_rejections_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.previous_rejections_count')) AS BIGINT) END END::BIGINT AS v_previous_rejections_count,
         CASE WHEN json_type(j, '$.email_domain') = 'VARCHAR' THEN (j->>'$.email_domain') END AS v_email_domain,
         CASE WHEN json_type(j, '$.phone_age_days') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.phone_age_days') AS BIGINT) WHEN json_type(j, '$.phone_age_days') = 'BOOLEAN' THEN CASE WHEN (j->>'$.phone_age_days') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.phone_age_days') = 'DOUBLE' THEN CASE WHEN (j->>'$.phone_age_days')::DOUBLE = floor((j->>'$.phone_age_days')::DOUBLE) THEN TRY_CAST((j->>'$.phone_age_days')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.phone_age_days') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.phone_age_days')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.phone_age_days')) AS BIGINT) END END::BIGINT AS v_phone_age_days,
         CASE WHEN json_type(j, '$.phone_type') = 'VARCHAR' THEN (j->>'$.phone_type') END AS v_phone_type,
         CASE WHEN json_type(j, '$.requested_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.requested_amount') AS DOUBLE) WHEN json_type(j, '$.requested_amount') = 'BOOLEAN' THEN CASE WHEN (j->>'$.requested_amount') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.requested_amount') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.requested_amount')) AS DOUBLE) END::DOUBLE AS v_requested_amount,
         CASE WHEN json_type(j, '$.loan_term_days') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.loan_term_days') AS BIGINT) WHEN json_type(j, '$.loan_term_days') = 'BOOLEAN' THEN CASE WHEN (j->>'$.loan_term_days') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.loan_term_days') = 'DOUBLE' THEN CASE WHEN (j->>'$.loan_term_days')::DOUBLE = floor((j->>'$.loan_term_days')::DOUBLE) THEN TRY_CAST((j->>'$.loan_term_days')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.loan_term_days') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.loan_term_days')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.loan_term_days')) AS BIGINT) END END::BIGINT AS v_loan_term_days,
         CASE WHEN json_type(j, '$.loan_type') = 'VARCHAR' THEN (j->>'$.loan_type') END AS v_loan_type,
         CASE WHEN json_type(j, '$.application_hour') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.application_hour') AS BIGINT) WHEN json_type(j, '$.application_hour') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_hour') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.application_hour') = 'DOUBLE' THEN CASE WHEN (j->>'$.application_hour')::DOUBLE = floor((j->>'$.application_hour')::DOUBLE) THEN TRY_CAST((j->>'$.application_hour')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.application_hour') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.application_hour')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.application_hour')) AS BIGINT) END END::BIGINT AS v_application_hour,
         CASE WHEN json_type(j, '$.application_weekday') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.application_weekday') AS BIGINT) WHEN json_type(j, '$.application_weekday') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_weekday') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.application_weekday') = 'DOUBLE' THEN CASE WHEN (j->>'$.application_weekday')::DOUBLE = floor((j->>'$.application_weekday')::DOUBLE) THEN TRY_CAST((j->>'$.application_weekday')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.application_weekday') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.application_weekday')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.application_weekday')) AS BIGINT) END END::BIGINT AS v_application_weekday,
         CASE WHEN json_type(j, '$.device_reuse_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.device_reuse_count') AS BIGINT) WHEN json_type(j, '$.device_reuse_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.device_reuse_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.device_reuse_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.device_reuse_count')::DOUBLE = floor((j->>'$.device_reuse_count')::DOUBLE) THEN TRY_CAST((j->>'$.device_reuse_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.device_reuse_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.device_reuse_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.device_reuse_count')) AS BIGINT) END END::BIGINT AS v_device_reuse_count,
         CASE WHEN json_type(j, '$.ip_reuse_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.ip_reuse_count') AS BIGINT) WHEN json_type(j, '$.ip_reuse_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.ip_reuse_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.ip_reuse_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.ip_reuse_count')::DOUBLE = floor((j->>'$.ip_reuse_count')::DOUBLE) THEN TRY_CAST((j->>'$.ip_reuse_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.ip_reuse_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.ip_reuse_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.ip_reuse_count')) AS BIGINT) END END::BIGINT AS v_ip_reuse_count,
         CASE WHEN json_type(j, '$.proxy_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.proxy_flag') AS BIGINT) WHEN json_type(j, '$.proxy_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.proxy_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.proxy_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.proxy_flag')::DOUBLE = floor((j->>'$.proxy_flag')::DOUBLE) THEN TRY_CAST((j->>'$.proxy_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.proxy_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.proxy_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.proxy_flag')) AS BIGINT) END END::BIGINT AS v_proxy_flag,
         CASE WHEN json_type(j, '$.vpn_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.vpn_flag') AS BIGINT) WHEN json_type(j, '$.vpn_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.vpn_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.vpn_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.vpn_flag')::DOUBLE = floor((j->>'$.vpn_flag')::DOUBLE) THEN TRY_CAST((j->>'$.vpn_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.vpn_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.vpn_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.vpn_flag')) AS BIGINT) END END::BIGINT AS v_vpn_flag,
         CASE WHEN json_type(j, '$.tor_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.tor_flag') AS BIGINT) WHEN json_type(j, '$.tor_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.tor_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.tor_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.tor_flag')::DOUBLE = floor((j->>'$.tor_flag')::DOUBLE) THEN TRY_CAST((j->>'$.tor_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.tor_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.tor_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.tor_flag')) AS BIGINT) END END::BIGINT AS v_tor_flag,
         CASE WHEN json_type(j, '$.browser_type') = 'VARCHAR' THEN (j->>'$.browser_type') END AS v_browser_type,
         CASE WHEN json_type(j, '$.os_type') = 'VARCHAR' THEN (j->>'$.os_type') END AS v_os_type,
         CASE WHEN json_type(j, '$.time_to_fill_application_sec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.time_to_fill_application_sec') AS BIGINT) WHEN json_type(j, '$.time_to_fill_application_sec') = 'BOOLEAN' THEN CASE WHEN (j->>'$.time_to_fill_application_sec') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.time_to_fill_application_sec') = 'DOUBLE' THEN CASE WHEN (j->>'$.time_to_fill_application_sec')::DOUBLE = floor((j->>'$.time_to_fill_application_sec')::DOUBLE) THEN TRY_CAST((j->>'$.time_to_fill_application_sec')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.time_to_fill_application_sec') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.time_to_fill_application_sec')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.time_to_fill_application_sec')) AS BIGINT) END END::BIGINT AS v_time_to_fill_application_sec,
         CASE WHEN json_type(j, '$.number_of_corrections') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.number_of_corrections') AS BIGINT) WHEN json_type(j, '$.number_of_corrections') = 'BOOLEAN' THEN CASE WHEN (j->>'$.number_of_corrections') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.number_of_corrections') = 'DOUBLE' THEN CASE WHEN (j->>'$.number_of_corrections')::DOUBLE = floor((j->>'$.number_of_corrections')::DOUBLE) THEN TRY_CAST((j->>'$.number_of_corrections')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.number_of_corrections') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.number_of_corrections')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.number_of_corrections')) AS BIGINT) END END::BIGINT AS v_number_of_corrections,
         CASE WHEN json_type(j, '$.copy_paste_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.copy_paste_ratio') AS DOUBLE) WHEN json_type(j, '$.copy_paste_ratio') = 'BOOLEAN' THEN CASE WHEN (j->>'$.copy_paste_ratio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.copy_paste_ratio') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.copy_paste_ratio')) AS DOUBLE) END::DOUBLE AS v_copy_paste_ratio,
         CASE WHEN json_type(j, '$.typing_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.typing_speed') AS DOUBLE) WHEN json_type(j, '$.typing_speed') = 'BOOLEAN' THEN CASE WHEN (j->>'$.typing_speed') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.typing_speed') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.typing_speed')) AS DOUBLE) END::DOUBLE AS v_typing_speed,
         CASE WHEN json_type(j, '$.night_application_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.night_application_flag') AS BIGINT) WHEN json_type(j, '$.night_application_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.night_application_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.night_application_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.night_application_flag')::DOUBLE = floor((j->>'$.night_application_flag')::DOUBLE) THEN TRY_CAST((j->>'$.night_application_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.night_application_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.night_application_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.night_application_flag')) AS BIGINT) END END::BIGINT AS v_night_application_flag,
         CASE WHEN json_type(j, '$.weekend_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.weekend_flag') AS BIGINT) WHEN json_type(j, '$.weekend_flag') = 'BOOLEAN' THEN CASE WHEN (j->>'$.weekend_flag') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.weekend_flag') = 'DOUBLE' THEN CASE WHEN (j->>'$.weekend_flag')::DOUBLE = floor((j->>'$.weekend_flag')::DOUBLE) THEN TRY_CAST((j->>'$.weekend_flag')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.weekend_flag') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.weekend_flag')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.weekend_flag')) AS BIGINT) END END::BIGINT AS v_weekend_flag,
         CASE WHEN json_type(j, '$.multiple_applications_last_1h') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.multiple_applications_last_1h') AS BIGINT) WHEN json_type(j, '$.multiple_applications_last_1h') = 'BOOLEAN' THEN CASE WHEN (j->>'$.multiple_applications_last_1h') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.multiple_applications_last_1h') = 'DOUBLE' THEN CASE WHEN (j->>'$.multiple_applications_last_1h')::DOUBLE = floor((j->>'$.multiple_applications_last_1h')::DOUBLE) THEN TRY_CAST((j->>'$.multiple_applications_last_1h')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.multiple_applications_last_1h') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.multiple_applications_last_1h')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.multiple_applications_last_1h')) AS BIGINT) END END::BIGINT AS v_multiple_applications_last_1h,
         CASE WHEN json_type(j, '$.multiple_applications_last_24h') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.multiple_applications_last_24h') AS BIGINT) WHEN json_type(j, '$.multiple_applications_last_24h') = 'BOOLEAN' THEN CASE WHEN (j->>'$.multiple_applications_last_24h') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.multiple_applications_last_24h') = 'DOUBLE' THEN CASE WHEN (j->>'$.multiple_applications_last_24h')::DOUBLE = floor((j->>'$.multiple_applications_last_24h')::DOUBLE) THEN TRY_CAST((j->>'$.multiple_applications_last_24h')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.multiple_applications_last_24h') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.multiple_applications_last_24h')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.multiple_applications_last_24h')) AS BIGINT) END END::BIGINT AS v_multiple_applications_last_24h,
         CASE WHEN json_type(j, '$.shared_device_with_other_iin_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.shared_device_with_other_iin_count') AS BIGINT) WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.shared_device_with_other_iin_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.shared_device_with_other_iin_count')::DOUBLE = floor((j->>'$.shared_device_with_other_iin_count')::DOUBLE) THEN TRY_CAST((j->>'$.shared_device_with_other_iin_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.shared_device_with_other_iin_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.shared_device_with_other_iin_count')) AS BIGINT) END END::BIGINT AS v_shared_device_with_other_iin_count,
         CASE WHEN json_type(j, '$.shared_ip_with_other_iin_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.shared_ip_with_other_iin_count') AS BIGINT) WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'BOOLEAN' THEN CASE WHEN (j->>'$.shared_ip_with_other_iin_count') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'DOUBLE' THEN CASE WHEN (j->>'$.shared_ip_with_other_iin_count')::DOUBLE = floor((j->>'$.shared_ip_with_other_iin_count')::DOUBLE) THEN TRY_CAST((j->>'$.shared_ip_with_other_iin_count')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.shared_ip_with_other_iin_count')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.shared_ip_with_other_iin_count')) AS BIGINT) END END::BIGINT AS v_shared_ip_with_other_iin_count,
         CASE WHEN json_type(j, '$.cluster_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_id') AS BIGINT) WHEN json_type(j, '$.cluster_id') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_id') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_id') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_id')::DOUBLE = floor((j->>'$.cluster_id')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_id')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_id') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_id')) AS BIGINT) END END::BIGINT AS v_cluster_id,
         CASE WHEN json_type(j, '$.cluster_size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_size') AS BIGINT) WHEN json_type(j, '$.cluster_size') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_size') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_size') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_size')::DOUBLE = floor((j->>'$.cluster_size')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_size')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_size') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_size')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_size')) AS BIGINT) END END::BIGINT AS v_cluster_size,
         CASE WHEN json_type(j, '$.cluster_fraud_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.cluster_fraud_ratio') AS DOUBLE) WHEN json_type(j, '$.cluster_fraud_ratio') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_fraud_ratio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.cluster_fraud_ratio') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.cluster_fraud_ratio')) AS DOUBLE) END::DOUBLE AS v_cluster_fraud_ratio,
         CASE WHEN json_type(j, '$.age_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.age_income_zscore') AS DOUBLE) WHEN json_type(j, '$.age_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.age_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.age_income_zscore')) AS DOUBLE) END::DOUBLE AS v_age_income_zscore,
         CASE WHEN json_type(j, '$.region_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.region_income_zscore') AS DOUBLE) WHEN json_type(j, '$.region_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.region_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.region_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.region_income_zscore')) AS DOUBLE) END::DOUBLE AS v_region_income_zscore,
         CASE WHEN json_type(j, '$.application_velocity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.application_velocity_score') AS DOUBLE) WHEN json_type(j, '$.application_velocity_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_velocity_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.application_velocity_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.application_velocity_score')) AS DOUBLE) END::DOUBLE AS v_application_velocity_score,
         CASE WHEN json_type(j, '$.anomaly_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.anomaly_score') AS DOUBLE) WHEN json_type(j, '$.anomaly_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.anomaly_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.anomaly_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.anomaly_score')) AS DOUBLE) END::DOUBLE AS v_anomaly_score
  FROM p
), e AS (
  SELECT request_id, j,
         CASE WHEN json_type(j, '$.age') IS NULL THEN 'missing' WHEN json_type(j, '$.age') = 'NULL' THEN 'null' WHEN v_age IS NULL THEN 'type' WHEN v_age < 18 OR v_age > 100 THEN 'range' END AS e_age,
         CASE WHEN json_type(j, '$.age_income_zscore') IS NULL THEN NULL WHEN json_type(j, '$.age_income_zscore') = 'NULL' THEN 'null' WHEN v_age_income_zscore IS NULL THEN 'type' WHEN ((v_age_income_zscore)::VARCHAR ILIKE '%nan%') THEN 'range' END AS e_age_income_zscore,
         CASE WHEN json_type(j, '$.anomaly_score') IS NULL THEN NULL WHEN json_type(j, '$.anomaly_score') = 'NULL' THEN 'null' WHEN v_anomaly_score IS NULL THEN 'type' WHEN ((v_anomaly_score)::VARCHAR ILIKE '%nan%') OR v_anomaly_score < 0 OR v_anomaly_score > 1 THEN 'range' END AS e_anomaly_score,
         CASE WHEN json_type(j, '$.application_hour') IS NULL THEN 'missing' WHEN json_type(j, '$.application_hour') = 'NULL' THEN 'null' WHEN v_application_hour IS NULL THEN 'type' WHEN v_application_hour < 0 OR v_application_hour > 23 THEN 'range' END AS e_application_hour,
         CASE WHEN json_type(j, '$.application_velocity_score') IS NULL THEN NULL WHEN json_type(j, '$.application_velocity_score') = 'NULL' THEN 'null' WHEN v_application_velocity_score IS NULL THEN 'type' WHEN ((v_application_velocity_score)::VARCHAR ILIKE '%nan%') OR v_application_velocity_score < 0 OR v_application_velocity_score > 10 THEN 'range' END AS e_application_velocity_score,
         CASE WHEN json_type(j, '$.application_weekday') IS NULL THEN 'missing' WHEN json_type(j, '$.application_weekday') = 'NULL' THEN 'null' WHEN v_application_weekday IS NULL THEN 'type' WHEN v_application_weekday < 0 OR v_application_weekday > 6 THEN 'range' END AS e_application_weekday,
         CASE WHEN json_type(j, '$.browser_type') IS NULL THEN 'missing' WHEN json_type(j, '$.browser_type') = 'NULL' THEN 'null' WHEN v_browser_type IS NULL THEN 'type' END AS e_browser_type,
         CASE WHEN json_type(j, '$.cluster_fraud_ratio') IS NULL THEN NULL WHEN json_type(j, '$.cluster_fraud_ratio') = 'NULL' THEN 'null' WHEN v_cluster_fraud_ratio IS NULL THEN 'type' WHEN ((v_cluster_fraud_ratio)::VARCHAR ILIKE '%nan%') OR v_cluster_fraud_ratio < 0 OR v_cluster_fraud_ratio > 1 THEN 'range' END AS e_cluster_fraud_ratio,
         CASE WHEN json_type(j, '$.cluster_id') IS NULL THEN NULL WHEN json_type(j, '$.cluster_id') = 'NULL' THEN 'null' WHEN v_cluster_id IS NULL THEN 'type' END AS e_cluster_id,
         CASE WHEN json_type(j, '$.cluster_size') IS NULL THEN NULL WHEN json_type(j, '$.cluster_size') = 'NULL' THEN 'null' WHEN v_cluster_size IS NULL THEN 'type' WHEN v_cluster_size < 0 THEN 'range' END AS e_cluster_size,
         CASE WHEN json_type(j, '$.copy_paste_ratio') IS NULL THEN 'missing' WHEN json_type(j, '$.copy_paste_ratio') = 'NULL' THEN 'null' WHEN v_copy_paste_ratio IS NULL THEN 'type' WHEN ((v_copy_paste_ratio)::VARCHAR ILIKE '%nan%') OR v_copy_paste_ratio < 0 OR v_copy_paste_ratio > 1 THEN 'range' END AS e_copy_paste_ratio,
         CASE WHEN json_type(j, '$.device_reuse_count') IS NULL THEN 'missing' WHEN json_type(j, '$.device_reuse_count') = 'NULL' THEN 'null' WHEN v_device_reuse_count IS NULL THEN 'type' WHEN v_device_reuse_count < 0 THEN 'range' END AS e_device_reuse_count,
         CASE WHEN json_type(j, '$.email_domain') IS NULL THEN 'missing' WHEN json_type(j, '$.email_domain') = 'NULL' THEN 'null' WHEN v_email_domain IS NULL THEN 'type' END AS e_email_domain,
         CASE WHEN json_type(j, '$.employment_type') IS NULL THEN 'missing' WHEN json_type(j, '$.employment_type') = 'NULL' THEN 'null' WHEN v_employment_type IS NULL THEN 'type' END AS e_employment_type,
         CASE WHEN json_type(j, '$.ip_reuse_count') IS NULL THEN 'missing' WHEN json_type(j, '$.ip_reuse_count') = 'NULL' THEN 'null' WHEN v_ip_reuse_count IS NULL THEN 'type' WHEN v_ip_reuse_count < 0 THEN 'range' END AS e_ip_reuse_count,
         CASE WHEN json_type(j, '$.loan_term_days') IS NULL THEN 'missing' WHEN json_type(j, '$.loan_term_days') = 'NULL' THEN 'null' WHEN v_loan_term_days IS NULL THEN 'type' WHEN v_loan_term_days <= 0 THEN 'range' END AS e_loan_term_days,
         CASE WHEN json_type(j, '$.loan_type') IS NULL THEN 'missing' WHEN json_type(j, '$.loan_type') = 'NULL' THEN 'null' WHEN v_loan_type IS NULL THEN 'type' END AS e_loan_type,
         CASE WHEN json_type(j, '$.monthly_income') IS NULL THEN 'missing' WHEN json_type(j, '$.monthly_income') = 'NULL' THEN 'null' WHEN v_monthly_income IS NULL THEN 'type' WHEN ((v_monthly_income)::VARCHAR ILIKE '%nan%') OR v_monthly_income < 0 THEN 'range' END AS e_monthly_income,
         CASE WHEN json_type(j, '$.multiple_applications_last_1h') IS NULL THEN 'missing' WHEN json_type(j, '$.multiple_applications_last_1h') = 'NULL' THEN 'null' WHEN v_multiple_applications_last_1h IS NULL THEN 'type' WHEN v_multiple_applications_last_1h < 0 THEN 'range' END AS e_multiple_applications_last_1h,
         CASE WHEN json_type(j, '$.multiple_applications_last_24h') IS NULL THEN 'missing' WHEN json_type(j, '$.multiple_applications_last_24h') = 'NULL' THEN 'null' WHEN v_multiple_applications_last_24h IS NULL THEN 'type' WHEN v_multiple_applications_last_24h < 0 THEN 'range' END AS e_multiple_applications_last_24h,
         CASE WHEN json_type(j, '$.night_application_flag') IS NULL THEN 'missing' WHEN json_type(j, '$.night_application_flag') = 'NULL' THEN 'null' WHEN v_night_application_flag IS NULL THEN 'type' WHEN v_night_application_flag < 0 OR v_night_application_flag > 1 THEN 'range' END AS e_night_application_flag,
         CASE WHEN json_type(j, '$.number_of_corrections') IS NULL THEN 'missing' WHEN json_type(j, '$.number_of_corrections') = 'NULL' THEN 'null' WHEN v_number_of_corrections IS NULL THEN 'type' WHEN v_number_of_corrections < 0 THEN 'range' END AS e_number_of_corrections,
         CASE WHEN json_type(j, '$.os_type') IS NULL THEN 'missing' WHEN json_type(j, '$.os_type') = 'NULL' THEN 'null' WHEN v_os_type IS NULL THEN 'type' END AS e_os_type,
         CASE WHEN json_type(j, '$.phone_age_days') IS NULL THEN 'missing' WHEN json_type(j, '$.phone_age_days') = 'NULL' THEN 'null' WHEN v_phone_age_days IS NULL THEN 'type' WHEN v_phone_age_days < 0 THEN 'range' END AS e_phone_age_days,
         CASE WHEN json_type(j, '$.phone_type') IS NULL THEN 'missing' WHEN json_type(j, '$.phone_type') = 'NULL' THEN 'null' WHEN v_phone_type IS NULL THEN 'type' END AS e_phone_type,
         CASE WHEN json_type(j, '$.previous_applications_count') IS NULL THEN 'missing' WHEN json_type(j, '$.previous_applications_count') = 'NULL' THEN 'null' WHEN v_previous_applications_count IS NULL THEN 'type' WHEN v_previous_applications_count < 0 THEN 'range' END AS e_previous_applications_count,
         CASE WHEN json_type(j, '$.previous_rejections_count') IS NULL THEN 'missing' WHEN json_type(j, '$.previous_rejections_count') = 'NULL' THEN 'null' WHEN v_previous_rejections_count IS NULL THEN 'type' WHEN v_previous_rejections_count < 0 THEN 'range' END AS e_previous_rejections_count,
         CASE WHEN json_type(j, '$.proxy_flag') IS NULL THEN 'missing' WHEN json_type(j, '$.proxy_flag') = 'NULL' THEN 'null' WHEN v_proxy_flag IS NULL THEN 'type' WHEN v_proxy_flag < 0 OR v_proxy_flag > 1 THEN 'range' END AS e_proxy_flag,
         CASE WHEN json_type(j, '$.region') IS NULL THEN 'missing' WHEN json_type(j, '$.region') = 'NULL' THEN 'null' WHEN v_region IS NULL THEN 'type' END AS e_region,
         CASE WHEN json_type(j, '$.region_income_zscore') IS NULL THEN NULL WHEN json_type(j, '$.region_income_zscore') = 'NULL' THEN 'null' WHEN v_region_income_zscore IS NULL THEN 'type' WHEN ((v_region_income_zscore)::VARCHAR ILIKE '%nan%') THEN 'range' END AS e_region_income_zscore,
         CASE WHEN json_type(j, '$.requested_amount') IS NULL THEN 'missing' WHEN json_type(j, '$.requested_amount') = 'NULL' THEN 'null' WHEN v_requested_amount IS NULL THEN 'type' WHEN ((v_requested_amount)::VARCHAR ILIKE '%nan%') OR v_requested_amount <= 0 THEN 'range' END AS e_requested_amount,
         CASE WHEN json_type(j, '$.shared_device_with_other_iin_count') IS NULL THEN 'missing' WHEN json_type(j, '$.shared_device_with_other_iin_count') = 'NULL' THEN 'null' WHEN v_shared_device_with_other_iin_count IS NULL THEN 'type' WHEN v_shared_device_with_other_iin_count < 0 THEN 'range' END AS e_shared_device_with_other_iin_count,
         CASE WHEN json_type(j, '$.shared_ip_with_other_iin_count') IS NULL THEN 'missing' WHEN json_type(j, '$.shared_ip_with_other_iin_count') = 'NULL' THEN 'null' WHEN v_shared_ip_with_other_iin_count IS NULL THEN 'type' WHEN v_shared_ip_with_other_iin_count < 0 THEN 'range' END AS e_shared_ip_with_other_iin_count,
         CASE WHEN json_type(j, '$.time_to_fill_application_sec') IS NULL THEN 'missing' WHEN json_type(j, '$.time_to_fill_application_sec') = 'NULL' THEN 'null' WHEN v_time_to_fill_application_sec IS NULL THEN 'type' WHEN v_time_to_fill_application_sec < 0 THEN 'range' END AS e_time_to_fill_application_sec,
         CASE WHEN json_type(j, '$.tor_flag') IS NULL THEN 'missing' WHEN json_type(j, '$.tor_flag') = 'NULL' THEN 'null' WHEN v_tor_flag IS NULL THEN 'type' WHEN v_tor_flag < 0 OR v_tor_flag > 1 THEN 'range' END AS e_tor_flag,
         CASE WHEN json_type(j, '$.typing_speed') IS NULL THEN 'missing' WHEN json_type(j, '$.typing_speed') = 'NULL' THEN 'null' WHEN v_typing_speed IS NULL THEN 'type' WHEN ((v_typing_speed)::VARCHAR ILIKE '%nan%') OR v_typing_speed < 0 THEN 'range' END AS e_typing_speed,
         CASE WHEN json_type(j, '$.vpn_flag') IS NULL THEN 'missing' WHEN json_type(j, '$.vpn_flag') = 'NULL' THEN 'null' WHEN v_vpn_flag IS NULL THEN 'type' WHEN v_vpn_flag < 0 OR v_vpn_flag > 1 THEN 'range' END AS e_vpn_flag,
         CASE WHEN json_type(j, '$.weekend_flag') IS NULL THEN 'missing' WHEN json_type(j, '$.weekend_flag') = 'NULL' THEN 'null' WHEN v_weekend_flag IS NULL THEN 'type' WHEN v_weekend_flag < 0 OR v_weekend_flag > 1 THEN 'range' END AS e_weekend_flag
  FROM v
), a AS (
  SELECT request_id,
         CASE WHEN j IS NULL THEN [{'field': 'payload', 'rule': 'malformed'}]
         ELSE list_filter([
      CASE WHEN e_age IS NOT NULL THEN {'field': 'age', 'rule': e_age} END,
      CASE WHEN e_age_income_zscore IS NOT NULL THEN {'field': 'age_income_zscore', 'rule': e_age_income_zscore} END,
      CASE WHEN e_anomaly_score IS NOT NULL THEN {'field': 'anomaly_score', 'rule': e_anomaly_score} END,
      CASE WHEN e_application_hour IS NOT NULL THEN {'field': 'application_hour', 'rule': e_application_hour} END,
      CASE WHEN e_application_velocity_score IS NOT NULL THEN {'field': 'application_velocity_score', 'rule': e_application_velocity_score} END,
      CASE WHEN e_application_weekday IS NOT NULL THEN {'field': 'application_weekday', 'rule': e_application_weekday} END,
      CASE WHEN e_browser_type IS NOT NULL THEN {'field': 'browser_type', 'rule': e_browser_type} END,
      CASE WHEN e_cluster_fraud_ratio IS NOT NULL THEN {'field': 'cluster_fraud_ratio', 'rule': e_cluster_fraud_ratio} END,
      CASE WHEN e_cluster_id IS NOT NULL THEN {'field': 'cluster_id', 'rule': e_cluster_id} END,
      CASE WHEN e_cluster_size IS NOT NULL THEN {'field': 'cluster_size', 'rule': e_cluster_size} END,
      CASE WHEN e_copy_paste_ratio IS NOT NULL THEN {'field': 'copy_paste_ratio', 'rule': e_copy_paste_ratio} END,
      CASE WHEN e_device_reuse_count IS NOT NULL THEN {'field': 'device_reuse_count', 'rule': e_device_reuse_count} END,
      CASE WHEN e_email_domain IS NOT NULL THEN {'field': 'email_domain', 'rule': e_email_domain} END,
      CASE WHEN e_employment_type IS NOT NULL THEN {'field': 'employment_type', 'rule': e_employment_type} END,
      CASE WHEN e_ip_reuse_count IS NOT NULL THEN {'field': 'ip_reuse_count', 'rule': e_ip_reuse_count} END,
      CASE WHEN e_loan_term_days IS NOT NULL THEN {'field': 'loan_term_days', 'rule': e_loan_term_days} END,
      CASE WHEN e_loan_type IS NOT NULL THEN {'field': 'loan_type', 'rule': e_loan_type} END,
      CASE WHEN e_monthly_income IS NOT NULL THEN {'field': 'monthly_income', 'rule': e_monthly_income} END,
      CASE WHEN e_multiple_applications_last_1h IS NOT NULL THEN {'field': 'multiple_applications_last_1h', 'rule': e_multiple_applications_last_1h} END,
      CASE WHEN e_multiple_applications_last_24h IS NOT NULL THEN {'field': 'multiple_applications_last_24h', 'rule': e_multiple_applications_last_24h} END,
      CASE WHEN e_night_application_flag IS NOT NULL THEN {'field': 'night_application_flag', 'rule': e_night_application_flag} END,
      CASE WHEN e_number_of_corrections IS NOT NULL THEN {'field': 'number_of_corrections', 'rule': e_number_of_corrections} END,
      CASE WHEN e_os_type IS NOT NULL THEN {'field': 'os_type', 'rule': e_os_type} END,
      CASE WHEN e_phone_age_days IS NOT NULL THEN {'field': 'phone_age_days', 'rule': e_phone_age_days} END,
      CASE WHEN e_phone_type IS NOT NULL THEN {'field': 'phone_type', 'rule': e_phone_type} END,
      CASE WHEN e_previous_applications_count IS NOT NULL THEN {'field': 'previous_applications_count', 'rule': e_previous_applications_count} END,
      CASE WHEN e_previous_rejections_count IS NOT NULL THEN {'field': 'previous_rejections_count', 'rule': e_previous_rejections_count} END,
      CASE WHEN e_proxy_flag IS NOT NULL THEN {'field': 'proxy_flag', 'rule': e_proxy_flag} END,
      CASE WHEN e_region IS NOT NULL THEN {'field': 'region', 'rule': e_region} END,
      CASE WHEN e_region_income_zscore IS NOT NULL THEN {'field': 'region_income_zscore', 'rule': e_region_income_zscore} END,
      CASE WHEN e_requested_amount IS NOT NULL THEN {'field': 'requested_amount', 'rule': e_requested_amount} END,
      CASE WHEN e_shared_device_with_other_iin_count IS NOT NULL THEN {'field': 'shared_device_with_other_iin_count', 'rule': e_shared_device_with_other_iin_count} END,
      CASE WHEN e_shared_ip_with_other_iin_count IS NOT NULL THEN {'field': 'shared_ip_with_other_iin_count', 'rule': e_shared_ip_with_other_iin_count} END,
      CASE WHEN e_time_to_fill_application_sec IS NOT NULL THEN {'field': 'time_to_fill_application_sec', 'rule': e_time_to_fill_application_sec} END,
      CASE WHEN e_tor_flag IS NOT NULL THEN {'field': 'tor_flag', 'rule': e_tor_flag} END,
      CASE WHEN e_typing_speed IS NOT NULL THEN {'field': 'typing_speed', 'rule': e_typing_speed} END,
      CASE WHEN e_vpn_flag IS NOT NULL THEN {'field': 'vpn_flag', 'rule': e_vpn_flag} END,
      CASE WHEN e_weekend_flag IS NOT NULL THEN {'field': 'weekend_flag', 'rule': e_weekend_flag} END
    ], lambda x: x IS NOT NULL) END AS errors
  FROM e
)
SELECT x.field AS field, x.rule AS rule, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, unnest(errors) AS x FROM a) GROUP BY 1, 2
