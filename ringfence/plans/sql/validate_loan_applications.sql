WITH d AS (SELECT DISTINCT * FROM loan_applications),
e AS (
  SELECT application_id,
         CASE WHEN age IS NULL THEN 'null' WHEN age < 18 OR age > 100 THEN 'range' END AS e_age,
         CASE WHEN application_hour IS NULL THEN 'null' WHEN application_hour < 0 OR application_hour > 23 THEN 'range' END AS e_application_hour,
         CASE WHEN application_weekday IS NULL THEN 'null' WHEN application_weekday < 0 OR application_weekday > 6 THEN 'range' END AS e_application_weekday,
         CASE WHEN browser_type IS NULL THEN 'null' END AS e_browser_type,
         CASE WHEN cluster_id IS NULL THEN NULL END AS e_cluster_id,
         CASE WHEN copy_paste_ratio IS NULL THEN 'null' WHEN ((copy_paste_ratio)::VARCHAR ILIKE '%nan%') OR copy_paste_ratio < 0 OR copy_paste_ratio > 1 THEN 'range' END AS e_copy_paste_ratio,
         CASE WHEN device_reuse_count IS NULL THEN 'null' WHEN device_reuse_count < 0 THEN 'range' END AS e_device_reuse_count,
         CASE WHEN email_domain IS NULL THEN 'null' END AS e_email_domain,
         CASE WHEN employment_type IS NULL THEN 'null' END AS e_employment_type,
         CASE WHEN ip_reuse_count IS NULL THEN 'null' WHEN ip_reuse_count < 0 THEN 'range' END AS e_ip_reuse_count,
         CASE WHEN is_fraud IS NULL THEN 'null' WHEN is_fraud < 0 OR is_fraud > 1 THEN 'range' END AS e_is_fraud,
         CASE WHEN loan_term_days IS NULL THEN 'null' WHEN loan_term_days <= 0 THEN 'range' END AS e_loan_term_days,
         CASE WHEN loan_type IS NULL THEN 'null' END AS e_loan_type,
         CASE WHEN monthly_income IS NULL THEN 'null' WHEN ((monthly_income)::VARCHAR ILIKE '%nan%') OR monthly_income < 0 THEN 'range' END AS e_monthly_income,
         CASE WHEN multiple_applications_last_1h IS NULL THEN 'null' WHEN multiple_applications_last_1h < 0 THEN 'range' END AS e_multiple_applications_last_1h,
         CASE WHEN multiple_applications_last_24h IS NULL THEN 'null' WHEN multiple_applications_last_24h < 0 THEN 'range' END AS e_multiple_applications_last_24h,
         CASE WHEN number_of_corrections IS NULL THEN 'null' WHEN number_of_corrections < 0 THEN 'range' END AS e_number_of_corrections,
         CASE WHEN os_type IS NULL THEN 'null' END AS e_os_type,
         CASE WHEN phone_age_days IS NULL THEN 'null' WHEN phone_age_days < 0 THEN 'range' END AS e_phone_age_days,
         CASE WHEN phone_type IS NULL THEN 'null' END AS e_phone_type,
         CASE WHEN previous_applications_count IS NULL THEN 'null' WHEN previous_applications_count < 0 THEN 'range' END AS e_previous_applications_count,
         CASE WHEN previous_rejections_count IS NULL THEN 'null' WHEN previous_rejections_count < 0 THEN 'range' END AS e_previous_rejections_count,
         CASE WHEN proxy_flag IS NULL THEN 'null' WHEN proxy_flag < 0 OR proxy_flag > 1 THEN 'range' END AS e_proxy_flag,
         CASE WHEN region IS NULL THEN 'null' END AS e_region,
         CASE WHEN requested_amount IS NULL THEN 'null' WHEN ((requested_amount)::VARCHAR ILIKE '%nan%') OR requested_amount <= 0 THEN 'range' END AS e_requested_amount,
         CASE WHEN shared_device_with_other_iin_count IS NULL THEN 'null' WHEN shared_device_with_other_iin_count < 0 THEN 'range' END AS e_shared_device_with_other_iin_count,
         CASE WHEN shared_ip_with_other_iin_count IS NULL THEN 'null' WHEN shared_ip_with_other_iin_count < 0 THEN 'range' END AS e_shared_ip_with_other_iin_count,
         CASE WHEN time_to_fill_application_sec IS NULL THEN 'null' WHEN time_to_fill_application_sec < 0 THEN 'range' END AS e_time_to_fill_application_sec,
         CASE WHEN tor_flag IS NULL THEN 'null' WHEN tor_flag < 0 OR tor_flag > 1 THEN 'range' END AS e_tor_flag,
         CASE WHEN typing_speed IS NULL THEN 'null' WHEN ((typing_speed)::VARCHAR ILIKE '%nan%') OR typing_speed < 0 THEN 'range' END AS e_typing_speed,
         CASE WHEN vpn_flag IS NULL THEN 'null' WHEN vpn_flag < 0 OR vpn_flag > 1 THEN 'range' END AS e_vpn_flag
  FROM d
), a AS (
  SELECT application_id, list_filter([
      CASE WHEN e_age IS NOT NULL THEN {'field': 'age', 'rule': e_age} END,
      CASE WHEN e_application_hour IS NOT NULL THEN {'field': 'application_hour', 'rule': e_application_hour} END,
      CASE WHEN e_application_weekday IS NOT NULL THEN {'field': 'application_weekday', 'rule': e_application_weekday} END,
      CASE WHEN e_browser_type IS NOT NULL THEN {'field': 'browser_type', 'rule': e_browser_type} END,
      CASE WHEN e_cluster_id IS NOT NULL THEN {'field': 'cluster_id', 'rule': e_cluster_id} END,
      CASE WHEN e_copy_paste_ratio IS NOT NULL THEN {'field': 'copy_paste_ratio', 'rule': e_copy_paste_ratio} END,
      CASE WHEN e_device_reuse_count IS NOT NULL THEN {'field': 'device_reuse_count', 'rule': e_device_reuse_count} END,
      CASE WHEN e_email_domain IS NOT NULL THEN {'field': 'email_domain', 'rule': e_email_domain} END,
      CASE WHEN e_employment_type IS NOT NULL THEN {'field': 'employment_type', 'rule': e_employment_type} END,
      CASE WHEN e_ip_reuse_count IS NOT NULL THEN {'field': 'ip_reuse_count', 'rule': e_ip_reuse_count} END,
      CASE WHEN e_is_fraud IS NOT NULL THEN {'field': 'is_fraud', 'rule': e_is_fraud} END,
      CASE WHEN e_loan_term_days IS NOT NULL THEN {'field': 'loan_term_days', 'rule': e_loan_term_days} END,
      CASE WHEN e_loan_type IS NOT NULL THEN {'field': 'loan_type', 'rule': e_loan_type} END,
      CASE WHEN e_monthly_income IS NOT NULL THEN {'field': 'monthly_income', 'rule': e_monthly_income} END,
      CASE WHEN e_multiple_applications_last_1h IS NOT NULL THEN {'field': 'multiple_applications_last_1h', 'rule': e_multiple_applications_last_1h} END,
      CASE WHEN e_multiple_applications_last_24h IS NOT NULL THEN {'field': 'multiple_applications_last_24h', 'rule': e_multiple_applications_last_24h} END,
      CASE WHEN e_number_of_corrections IS NOT NULL THEN {'field': 'number_of_corrections', 'rule': e_number_of_corrections} END,
      CASE WHEN e_os_type IS NOT NULL THEN {'field': 'os_type', 'rule': e_os_type} END,
      CASE WHEN e_phone_age_days IS NOT NULL THEN {'field': 'phone_age_days', 'rule': e_phone_age_days} END,
      CASE WHEN e_phone_type IS NOT NULL THEN {'field': 'phone_type', 'rule': e_phone_type} END,
      CASE WHEN e_previous_applications_count IS NOT NULL THEN {'field': 'previous_applications_count', 'rule': e_previous_applications_count} END,
      CASE WHEN e_previous_rejections_count IS NOT NULL THEN {'field': 'previous_rejections_count', 'rule': e_previous_rejections_count} END,
      CASE WHEN e_proxy_flag IS NOT NULL THEN {'field': 'proxy_flag', 'rule': e_proxy_flag} END,
      CASE WHEN e_region IS NOT NULL THEN {'field': 'region', 'rule': e_region} END,
      CASE WHEN e_requested_amount IS NOT NULL THEN {'field': 'requested_amount', 'rule': e_requested_amount} END,
      CASE WHEN e_shared_device_with_other_iin_count IS NOT NULL THEN {'field': 'shared_device_with_other_iin_count', 'rule': e_shared_device_with_other_iin_count} END,
      CASE WHEN e_shared_ip_with_other_iin_count IS NOT NULL THEN {'field': 'shared_ip_with_other_iin_count', 'rule': e_shared_ip_with_other_iin_count} END,
      CASE WHEN e_time_to_fill_application_sec IS NOT NULL THEN {'field': 'time_to_fill_application_sec', 'rule': e_time_to_fill_application_sec} END,
      CASE WHEN e_tor_flag IS NOT NULL THEN {'field': 'tor_flag', 'rule': e_tor_flag} END,
      CASE WHEN e_typing_speed IS NOT NULL THEN {'field': 'typing_speed', 'rule': e_typing_speed} END,
      CASE WHEN e_vpn_flag IS NOT NULL THEN {'field': 'vpn_flag', 'rule': e_vpn_flag} END
    ], lambda x: x IS NOT NULL) AS errors
  FROM e
)
SELECT application_id, len(errors) = 0 AS is_valid, errors FROM a
