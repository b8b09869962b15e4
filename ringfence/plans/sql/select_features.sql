SELECT application_id, age, monthly_income, previous_applications_count, previous_rejections_count,
       phone_age_days, requested_amount, loan_term_days, application_hour, application_weekday,
       device_reuse_count, ip_reuse_count, proxy_flag, vpn_flag, tor_flag, time_to_fill_application_sec,
       number_of_corrections, copy_paste_ratio, typing_speed, multiple_applications_last_1h,
       multiple_applications_last_24h, shared_device_with_other_iin_count, shared_ip_with_other_iin_count,
       cluster_id, region, employment_type, email_domain, phone_type, loan_type, browser_type, os_type,
       is_fraud
FROM (SELECT DISTINCT * FROM loan_applications)
