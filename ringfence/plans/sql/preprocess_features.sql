WITH d AS (SELECT DISTINCT * FROM loan_applications),
u AS (
  SELECT DISTINCT 'region' AS col, region AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND region IS NOT NULL
  UNION ALL SELECT DISTINCT 'employment_type' AS col, employment_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND employment_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'email_domain' AS col, email_domain AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND email_domain IS NOT NULL
  UNION ALL SELECT DISTINCT 'phone_type' AS col, phone_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND phone_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'loan_type' AS col, loan_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND loan_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'browser_type' AS col, browser_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND browser_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'os_type' AS col, os_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND os_type IS NOT NULL
), v AS (SELECT col, v, (row_number() OVER (PARTITION BY col ORDER BY v) - 1)::INTEGER AS code FROM u)
, f AS (
  SELECT avg(CASE WHEN NOT ((age::DOUBLE)::VARCHAR ILIKE '%nan%') THEN age::DOUBLE END) AS m_age, CASE WHEN stddev_pop(CASE WHEN NOT ((age::DOUBLE)::VARCHAR ILIKE '%nan%') THEN age::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((age::DOUBLE)::VARCHAR ILIKE '%nan%') THEN age::DOUBLE END) END AS s_age,
         avg(CASE WHEN NOT ((monthly_income::DOUBLE)::VARCHAR ILIKE '%nan%') THEN monthly_income::DOUBLE END) AS m_monthly_income, CASE WHEN stddev_pop(CASE WHEN NOT ((monthly_income::DOUBLE)::VARCHAR ILIKE '%nan%') THEN monthly_income::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((monthly_income::DOUBLE)::VARCHAR ILIKE '%nan%') THEN monthly_income::DOUBLE END) END AS s_monthly_income,
         avg(CASE WHEN NOT ((previous_applications_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_applications_count::DOUBLE END) AS m_previous_applications_count, CASE WHEN stddev_pop(CASE WHEN NOT ((previous_applications_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_applications_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((previous_applications_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_applications_count::DOUBLE END) END AS s_previous_applications_count,
         avg(CASE WHEN NOT ((previous_rejections_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_rejections_count::DOUBLE END) AS m_previous_rejections_count, CASE WHEN stddev_pop(CASE WHEN NOT ((previous_rejections_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_rejections_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((previous_rejections_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN previous_rejections_count::DOUBLE END) END AS s_previous_rejections_count,
         avg(CASE WHEN NOT ((phone_age_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN phone_age_days::DOUBLE END) AS m_phone_age_days, CASE WHEN stddev_pop(CASE WHEN NOT ((phone_age_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN phone_age_days::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((phone_age_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN phone_age_days::DOUBLE END) END AS s_phone_age_days,
         avg(CASE WHEN NOT ((requested_amount::DOUBLE)::VARCHAR ILIKE '%nan%') THEN requested_amount::DOUBLE END) AS m_requested_amount, CASE WHEN stddev_pop(CASE WHEN NOT ((requested_amount::DOUBLE)::VARCHAR ILIKE '%nan%') THEN requested_amount::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((requested_amount::DOUBLE)::VARCHAR ILIKE '%nan%') THEN requested_amount::DOUBLE END) END AS s_requested_amount,
         avg(CASE WHEN NOT ((loan_term_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN loan_term_days::DOUBLE END) AS m_loan_term_days, CASE WHEN stddev_pop(CASE WHEN NOT ((loan_term_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN loan_term_days::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((loan_term_days::DOUBLE)::VARCHAR ILIKE '%nan%') THEN loan_term_days::DOUBLE END) END AS s_loan_term_days,
         avg(CASE WHEN NOT ((application_hour::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_hour::DOUBLE END) AS m_application_hour, CASE WHEN stddev_pop(CASE WHEN NOT ((application_hour::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_hour::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((application_hour::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_hour::DOUBLE END) END AS s_application_hour,
         avg(CASE WHEN NOT ((application_weekday::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_weekday::DOUBLE END) AS m_application_weekday, CASE WHEN stddev_pop(CASE WHEN NOT ((application_weekday::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_weekday::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((application_weekday::DOUBLE)::VARCHAR ILIKE '%nan%') THEN application_weekday::DOUBLE END) END AS s_application_weekday,
         avg(CASE WHEN NOT ((device_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN device_reuse_count::DOUBLE END) AS m_device_reuse_count, CASE WHEN stddev_pop(CASE WHEN NOT ((device_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN device_reuse_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((device_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN device_reuse_count::DOUBLE END) END AS s_device_reuse_count,
         avg(CASE WHEN NOT ((ip_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN ip_reuse_count::DOUBLE END) AS m_ip_reuse_count, CASE WHEN stddev_pop(CASE WHEN NOT ((ip_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN ip_reuse_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((ip_reuse_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN ip_reuse_count::DOUBLE END) END AS s_ip_reuse_count,
         avg(CASE WHEN NOT ((proxy_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN proxy_flag::DOUBLE END) AS m_proxy_flag, CASE WHEN stddev_pop(CASE WHEN NOT ((proxy_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN proxy_flag::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((proxy_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN proxy_flag::DOUBLE END) END AS s_proxy_flag,
         avg(CASE WHEN NOT ((vpn_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN vpn_flag::DOUBLE END) AS m_vpn_flag, CASE WHEN stddev_pop(CASE WHEN NOT ((vpn_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN vpn_flag::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((vpn_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN vpn_flag::DOUBLE END) END AS s_vpn_flag,
         avg(CASE WHEN NOT ((tor_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN tor_flag::DOUBLE END) AS m_tor_flag, CASE WHEN stddev_pop(CASE WHEN NOT ((tor_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN tor_flag::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((tor_flag::DOUBLE)::VARCHAR ILIKE '%nan%') THEN tor_flag::DOUBLE END) END AS s_tor_flag,
         avg(CASE WHEN NOT ((time_to_fill_application_sec::DOUBLE)::VARCHAR ILIKE '%nan%') THEN time_to_fill_application_sec::DOUBLE END) AS m_time_to_fill_application_sec, CASE WHEN stddev_pop(CASE WHEN NOT ((time_to_fill_application_sec::DOUBLE)::VARCHAR ILIKE '%nan%') THEN time_to_fill_application_sec::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((time_to_fill_application_sec::DOUBLE)::VARCHAR ILIKE '%nan%') THEN time_to_fill_application_sec::DOUBLE END) END AS s_time_to_fill_application_sec,
         avg(CASE WHEN NOT ((number_of_corrections::DOUBLE)::VARCHAR ILIKE '%nan%') THEN number_of_corrections::DOUBLE END) AS m_number_of_corrections, CASE WHEN stddev_pop(CASE WHEN NOT ((number_of_corrections::DOUBLE)::VARCHAR ILIKE '%nan%') THEN number_of_corrections::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((number_of_corrections::DOUBLE)::VARCHAR ILIKE '%nan%') THEN number_of_corrections::DOUBLE END) END AS s_number_of_corrections,
         avg(CASE WHEN NOT ((copy_paste_ratio::DOUBLE)::VARCHAR ILIKE '%nan%') THEN copy_paste_ratio::DOUBLE END) AS m_copy_paste_ratio, CASE WHEN stddev_pop(CASE WHEN NOT ((copy_paste_ratio::DOUBLE)::VARCHAR ILIKE '%nan%') THEN copy_paste_ratio::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((copy_paste_ratio::DOUBLE)::VARCHAR ILIKE '%nan%') THEN copy_paste_ratio::DOUBLE END) END AS s_copy_paste_ratio,
         avg(CASE WHEN NOT ((typing_speed::DOUBLE)::VARCHAR ILIKE '%nan%') THEN typing_speed::DOUBLE END) AS m_typing_speed, CASE WHEN stddev_pop(CASE WHEN NOT ((typing_speed::DOUBLE)::VARCHAR ILIKE '%nan%') THEN typing_speed::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((typing_speed::DOUBLE)::VARCHAR ILIKE '%nan%') THEN typing_speed::DOUBLE END) END AS s_typing_speed,
         avg(CASE WHEN NOT ((multiple_applications_last_1h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_1h::DOUBLE END) AS m_multiple_applications_last_1h, CASE WHEN stddev_pop(CASE WHEN NOT ((multiple_applications_last_1h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_1h::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((multiple_applications_last_1h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_1h::DOUBLE END) END AS s_multiple_applications_last_1h,
         avg(CASE WHEN NOT ((multiple_applications_last_24h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_24h::DOUBLE END) AS m_multiple_applications_last_24h, CASE WHEN stddev_pop(CASE WHEN NOT ((multiple_applications_last_24h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_24h::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((multiple_applications_last_24h::DOUBLE)::VARCHAR ILIKE '%nan%') THEN multiple_applications_last_24h::DOUBLE END) END AS s_multiple_applications_last_24h,
         avg(CASE WHEN NOT ((shared_device_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_device_with_other_iin_count::DOUBLE END) AS m_shared_device_with_other_iin_count, CASE WHEN stddev_pop(CASE WHEN NOT ((shared_device_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_device_with_other_iin_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((shared_device_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_device_with_other_iin_count::DOUBLE END) END AS s_shared_device_with_other_iin_count,
         avg(CASE WHEN NOT ((shared_ip_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_ip_with_other_iin_count::DOUBLE END) AS m_shared_ip_with_other_iin_count, CASE WHEN stddev_pop(CASE WHEN NOT ((shared_ip_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_ip_with_other_iin_count::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((shared_ip_with_other_iin_count::DOUBLE)::VARCHAR ILIKE '%nan%') THEN shared_ip_with_other_iin_count::DOUBLE END) END AS s_shared_ip_with_other_iin_count,
         avg(CASE WHEN NOT ((cluster_id::DOUBLE)::VARCHAR ILIKE '%nan%') THEN cluster_id::DOUBLE END) AS m_cluster_id, CASE WHEN stddev_pop(CASE WHEN NOT ((cluster_id::DOUBLE)::VARCHAR ILIKE '%nan%') THEN cluster_id::DOUBLE END) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN NOT ((cluster_id::DOUBLE)::VARCHAR ILIKE '%nan%') THEN cluster_id::DOUBLE END) END AS s_cluster_id
  FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
)
SELECT d.application_id,
       [coalesce(CASE WHEN (((d.age::DOUBLE - m_age) / s_age)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.age::DOUBLE - m_age) / s_age END, 0.0),
         coalesce(CASE WHEN (((d.monthly_income::DOUBLE - m_monthly_income) / s_monthly_income)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.monthly_income::DOUBLE - m_monthly_income) / s_monthly_income END, 0.0),
         coalesce(CASE WHEN (((d.previous_applications_count::DOUBLE - m_previous_applications_count) / s_previous_applications_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.previous_applications_count::DOUBLE - m_previous_applications_count) / s_previous_applications_count END, 0.0),
         coalesce(CASE WHEN (((d.previous_rejections_count::DOUBLE - m_previous_rejections_count) / s_previous_rejections_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.previous_rejections_count::DOUBLE - m_previous_rejections_count) / s_previous_rejections_count END, 0.0),
         coalesce(CASE WHEN (((d.phone_age_days::DOUBLE - m_phone_age_days) / s_phone_age_days)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.phone_age_days::DOUBLE - m_phone_age_days) / s_phone_age_days END, 0.0),
         coalesce(CASE WHEN (((d.requested_amount::DOUBLE - m_requested_amount) / s_requested_amount)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.requested_amount::DOUBLE - m_requested_amount) / s_requested_amount END, 0.0),
         coalesce(CASE WHEN (((d.loan_term_days::DOUBLE - m_loan_term_days) / s_loan_term_days)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.loan_term_days::DOUBLE - m_loan_term_days) / s_loan_term_days END, 0.0),
         coalesce(CASE WHEN (((d.application_hour::DOUBLE - m_application_hour) / s_application_hour)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.application_hour::DOUBLE - m_application_hour) / s_application_hour END, 0.0),
         coalesce(CASE WHEN (((d.application_weekday::DOUBLE - m_application_weekday) / s_application_weekday)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.application_weekday::DOUBLE - m_application_weekday) / s_application_weekday END, 0.0),
         coalesce(CASE WHEN (((d.device_reuse_count::DOUBLE - m_device_reuse_count) / s_device_reuse_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.device_reuse_count::DOUBLE - m_device_reuse_count) / s_device_reuse_count END, 0.0),
         coalesce(CASE WHEN (((d.ip_reuse_count::DOUBLE - m_ip_reuse_count) / s_ip_reuse_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.ip_reuse_count::DOUBLE - m_ip_reuse_count) / s_ip_reuse_count END, 0.0),
         coalesce(CASE WHEN (((d.proxy_flag::DOUBLE - m_proxy_flag) / s_proxy_flag)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.proxy_flag::DOUBLE - m_proxy_flag) / s_proxy_flag END, 0.0),
         coalesce(CASE WHEN (((d.vpn_flag::DOUBLE - m_vpn_flag) / s_vpn_flag)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.vpn_flag::DOUBLE - m_vpn_flag) / s_vpn_flag END, 0.0),
         coalesce(CASE WHEN (((d.tor_flag::DOUBLE - m_tor_flag) / s_tor_flag)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.tor_flag::DOUBLE - m_tor_flag) / s_tor_flag END, 0.0),
         coalesce(CASE WHEN (((d.time_to_fill_application_sec::DOUBLE - m_time_to_fill_application_sec) / s_time_to_fill_application_sec)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.time_to_fill_application_sec::DOUBLE - m_time_to_fill_application_sec) / s_time_to_fill_application_sec END, 0.0),
         coalesce(CASE WHEN (((d.number_of_corrections::DOUBLE - m_number_of_corrections) / s_number_of_corrections)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.number_of_corrections::DOUBLE - m_number_of_corrections) / s_number_of_corrections END, 0.0),
         coalesce(CASE WHEN (((d.copy_paste_ratio::DOUBLE - m_copy_paste_ratio) / s_copy_paste_ratio)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.copy_paste_ratio::DOUBLE - m_copy_paste_ratio) / s_copy_paste_ratio END, 0.0),
         coalesce(CASE WHEN (((d.typing_speed::DOUBLE - m_typing_speed) / s_typing_speed)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.typing_speed::DOUBLE - m_typing_speed) / s_typing_speed END, 0.0),
         coalesce(CASE WHEN (((d.multiple_applications_last_1h::DOUBLE - m_multiple_applications_last_1h) / s_multiple_applications_last_1h)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.multiple_applications_last_1h::DOUBLE - m_multiple_applications_last_1h) / s_multiple_applications_last_1h END, 0.0),
         coalesce(CASE WHEN (((d.multiple_applications_last_24h::DOUBLE - m_multiple_applications_last_24h) / s_multiple_applications_last_24h)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.multiple_applications_last_24h::DOUBLE - m_multiple_applications_last_24h) / s_multiple_applications_last_24h END, 0.0),
         coalesce(CASE WHEN (((d.shared_device_with_other_iin_count::DOUBLE - m_shared_device_with_other_iin_count) / s_shared_device_with_other_iin_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.shared_device_with_other_iin_count::DOUBLE - m_shared_device_with_other_iin_count) / s_shared_device_with_other_iin_count END, 0.0),
         coalesce(CASE WHEN (((d.shared_ip_with_other_iin_count::DOUBLE - m_shared_ip_with_other_iin_count) / s_shared_ip_with_other_iin_count)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.shared_ip_with_other_iin_count::DOUBLE - m_shared_ip_with_other_iin_count) / s_shared_ip_with_other_iin_count END, 0.0),
         coalesce(CASE WHEN (((d.cluster_id::DOUBLE - m_cluster_id) / s_cluster_id)::VARCHAR ILIKE '%nan%') THEN NULL ELSE (d.cluster_id::DOUBLE - m_cluster_id) / s_cluster_id END, 0.0),
         coalesce((CASE WHEN d.region IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'region' AND v.v = d.region), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.employment_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'employment_type' AND v.v = d.employment_type), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.email_domain IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'email_domain' AND v.v = d.email_domain), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.phone_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'phone_type' AND v.v = d.phone_type), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.loan_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'loan_type' AND v.v = d.loan_type), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.browser_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'browser_type' AND v.v = d.browser_type), -1) END)::DOUBLE, 0.0),
         coalesce((CASE WHEN d.os_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'os_type' AND v.v = d.os_type), -1) END)::DOUBLE, 0.0)]::DOUBLE[] AS features
FROM d, f
