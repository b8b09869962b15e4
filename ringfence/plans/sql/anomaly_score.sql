WITH d AS (SELECT DISTINCT * FROM loan_applications),
c AS (SELECT cluster_id, round_even(avg(is_fraud::DOUBLE) * 1000, 0) / 1000 AS r
      FROM d WHERE cluster_id >= 0 GROUP BY cluster_id),
s AS (
  SELECT d.application_id,
         1.5 * proxy_flag + vpn_flag + 3 * tor_flag
           + 0.8 * (CASE WHEN application_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END)
           + 3 * copy_paste_ratio + 2 * device_reuse_count / 50 + 2 * ip_reuse_count / 60
           + 2 * shared_device_with_other_iin_count / 20 + 2 * shared_ip_with_other_iin_count / 25
           + 3 * coalesce(CASE WHEN d.cluster_id >= 0 THEN c.r END, 0.0) AS s
  FROM d LEFT JOIN c ON d.cluster_id = c.cluster_id
), b AS (SELECT min(s) FILTER (WHERE NOT ((s)::VARCHAR ILIKE '%nan%')) AS lo, max(s) FILTER (WHERE NOT ((s)::VARCHAR ILIKE '%nan%')) AS hi FROM s)
SELECT application_id,
       CASE WHEN NOT ((s)::VARCHAR ILIKE '%nan%') THEN round_even((s - lo) / (hi - lo + 1e-9) * 10000, 0) / 10000 END AS anomaly_score
FROM s, b
