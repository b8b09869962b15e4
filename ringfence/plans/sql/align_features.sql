SELECT application_id, age::DOUBLE AS age, monthly_income::DOUBLE AS monthly_income,
       previous_applications_count::DOUBLE AS previous_applications_count,
       previous_rejections_count::DOUBLE AS previous_rejections_count,
       phone_age_days::DOUBLE AS phone_age_days, requested_amount::DOUBLE AS requested_amount,
       loan_term_days::DOUBLE AS loan_term_days, application_hour::DOUBLE AS application_hour,
       application_weekday::DOUBLE AS application_weekday, device_reuse_count::DOUBLE AS device_reuse_count,
       ip_reuse_count::DOUBLE AS ip_reuse_count, proxy_flag::DOUBLE AS proxy_flag, vpn_flag::DOUBLE AS vpn_flag,
       tor_flag::DOUBLE AS tor_flag, time_to_fill_application_sec::DOUBLE AS time_to_fill_application_sec,
       number_of_corrections::DOUBLE AS number_of_corrections, copy_paste_ratio::DOUBLE AS copy_paste_ratio,
       typing_speed::DOUBLE AS typing_speed, 0.0::DOUBLE AS night_application_flag, 0.0::DOUBLE AS weekend_flag,
       multiple_applications_last_1h::DOUBLE AS multiple_applications_last_1h,
       multiple_applications_last_24h::DOUBLE AS multiple_applications_last_24h,
       shared_device_with_other_iin_count::DOUBLE AS shared_device_with_other_iin_count,
       shared_ip_with_other_iin_count::DOUBLE AS shared_ip_with_other_iin_count,
       cluster_id::DOUBLE AS cluster_id, 0.0::DOUBLE AS cluster_size, 0.0::DOUBLE AS age_income_zscore,
       0.0::DOUBLE AS region_income_zscore, 0.0::DOUBLE AS application_velocity_score,
       region, employment_type, email_domain, phone_type, loan_type, browser_type, os_type
FROM (SELECT DISTINCT * FROM loan_applications)
