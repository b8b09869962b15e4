WITH d AS (SELECT DISTINCT application_id, coalesce(cluster_id, -1) AS cid, is_fraud FROM loan_applications),
c AS (SELECT cid, count(*) AS n, round_even(avg(is_fraud::DOUBLE) * 1000, 0) / 1000 AS r
      FROM d WHERE cid >= 0 GROUP BY cid)
SELECT d.application_id,
       (CASE WHEN d.cid >= 0 THEN c.n ELSE 1 END)::BIGINT AS cluster_size,
       CASE WHEN d.cid >= 0 THEN c.r ELSE 0.0 END::DOUBLE AS cluster_fraud_ratio
FROM d LEFT JOIN c ON d.cid = c.cid
