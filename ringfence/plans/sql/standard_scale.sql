WITH d AS (SELECT DISTINCT * FROM loan_applications),
f AS (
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
       (d.age::DOUBLE - m_age) / s_age AS age,
       (d.monthly_income::DOUBLE - m_monthly_income) / s_monthly_income AS monthly_income,
       (d.previous_applications_count::DOUBLE - m_previous_applications_count) / s_previous_applications_count AS previous_applications_count,
       (d.previous_rejections_count::DOUBLE - m_previous_rejections_count) / s_previous_rejections_count AS previous_rejections_count,
       (d.phone_age_days::DOUBLE - m_phone_age_days) / s_phone_age_days AS phone_age_days,
       (d.requested_amount::DOUBLE - m_requested_amount) / s_requested_amount AS requested_amount,
       (d.loan_term_days::DOUBLE - m_loan_term_days) / s_loan_term_days AS loan_term_days,
       (d.application_hour::DOUBLE - m_application_hour) / s_application_hour AS application_hour,
       (d.application_weekday::DOUBLE - m_application_weekday) / s_application_weekday AS application_weekday,
       (d.device_reuse_count::DOUBLE - m_device_reuse_count) / s_device_reuse_count AS device_reuse_count,
       (d.ip_reuse_count::DOUBLE - m_ip_reuse_count) / s_ip_reuse_count AS ip_reuse_count,
       (d.proxy_flag::DOUBLE - m_proxy_flag) / s_proxy_flag AS proxy_flag,
       (d.vpn_flag::DOUBLE - m_vpn_flag) / s_vpn_flag AS vpn_flag,
       (d.tor_flag::DOUBLE - m_tor_flag) / s_tor_flag AS tor_flag,
       (d.time_to_fill_application_sec::DOUBLE - m_time_to_fill_application_sec) / s_time_to_fill_application_sec AS time_to_fill_application_sec,
       (d.number_of_corrections::DOUBLE - m_number_of_corrections) / s_number_of_corrections AS number_of_corrections,
       (d.copy_paste_ratio::DOUBLE - m_copy_paste_ratio) / s_copy_paste_ratio AS copy_paste_ratio,
       (d.typing_speed::DOUBLE - m_typing_speed) / s_typing_speed AS typing_speed,
       (d.multiple_applications_last_1h::DOUBLE - m_multiple_applications_last_1h) / s_multiple_applications_last_1h AS multiple_applications_last_1h,
       (d.multiple_applications_last_24h::DOUBLE - m_multiple_applications_last_24h) / s_multiple_applications_last_24h AS multiple_applications_last_24h,
       (d.shared_device_with_other_iin_count::DOUBLE - m_shared_device_with_other_iin_count) / s_shared_device_with_other_iin_count AS shared_device_with_other_iin_count,
       (d.shared_ip_with_other_iin_count::DOUBLE - m_shared_ip_with_other_iin_count) / s_shared_ip_with_other_iin_count AS shared_ip_with_other_iin_count,
       (d.cluster_id::DOUBLE - m_cluster_id) / s_cluster_id AS cluster_id
FROM d, f
