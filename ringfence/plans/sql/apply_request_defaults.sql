WITH d AS (SELECT DISTINCT * FROM scoring_requests),
p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM d
)
SELECT request_id,
       (CASE WHEN json_type(j, '$.cluster_id') IS NULL THEN -1 ELSE CASE WHEN json_type(j, '$.cluster_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_id') AS BIGINT) WHEN json_type(j, '$.cluster_id') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_id') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_id') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_id')::DOUBLE = floor((j->>'$.cluster_id')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_id')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_id') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_id')) AS BIGINT) END END::BIGINT END)::BIGINT AS cluster_id,
       (CASE WHEN json_type(j, '$.cluster_size') IS NULL THEN 1 ELSE CASE WHEN json_type(j, '$.cluster_size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->>'$.cluster_size') AS BIGINT) WHEN json_type(j, '$.cluster_size') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_size') = 'true' THEN 1 ELSE 0 END WHEN json_type(j, '$.cluster_size') = 'DOUBLE' THEN CASE WHEN (j->>'$.cluster_size')::DOUBLE = floor((j->>'$.cluster_size')::DOUBLE) THEN TRY_CAST((j->>'$.cluster_size')::DOUBLE AS BIGINT) END WHEN json_type(j, '$.cluster_size') = 'VARCHAR' THEN CASE WHEN regexp_full_match(trim((j->>'$.cluster_size')), '[+-]?[0-9]+') THEN TRY_CAST(trim((j->>'$.cluster_size')) AS BIGINT) END END::BIGINT END)::BIGINT AS cluster_size,
       (CASE WHEN json_type(j, '$.cluster_fraud_ratio') IS NULL THEN 0.0 ELSE CASE WHEN json_type(j, '$.cluster_fraud_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.cluster_fraud_ratio') AS DOUBLE) WHEN json_type(j, '$.cluster_fraud_ratio') = 'BOOLEAN' THEN CASE WHEN (j->>'$.cluster_fraud_ratio') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.cluster_fraud_ratio') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.cluster_fraud_ratio')) AS DOUBLE) END::DOUBLE END)::DOUBLE AS cluster_fraud_ratio,
       (CASE WHEN json_type(j, '$.age_income_zscore') IS NULL THEN 0.0 ELSE CASE WHEN json_type(j, '$.age_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.age_income_zscore') AS DOUBLE) WHEN json_type(j, '$.age_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.age_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.age_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.age_income_zscore')) AS DOUBLE) END::DOUBLE END)::DOUBLE AS age_income_zscore,
       (CASE WHEN json_type(j, '$.region_income_zscore') IS NULL THEN 0.0 ELSE CASE WHEN json_type(j, '$.region_income_zscore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.region_income_zscore') AS DOUBLE) WHEN json_type(j, '$.region_income_zscore') = 'BOOLEAN' THEN CASE WHEN (j->>'$.region_income_zscore') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.region_income_zscore') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.region_income_zscore')) AS DOUBLE) END::DOUBLE END)::DOUBLE AS region_income_zscore,
       (CASE WHEN json_type(j, '$.application_velocity_score') IS NULL THEN 1.0 ELSE CASE WHEN json_type(j, '$.application_velocity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.application_velocity_score') AS DOUBLE) WHEN json_type(j, '$.application_velocity_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.application_velocity_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.application_velocity_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.application_velocity_score')) AS DOUBLE) END::DOUBLE END)::DOUBLE AS application_velocity_score,
       (CASE WHEN json_type(j, '$.anomaly_score') IS NULL THEN 0.0 ELSE CASE WHEN json_type(j, '$.anomaly_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST((j->>'$.anomaly_score') AS DOUBLE) WHEN json_type(j, '$.anomaly_score') = 'BOOLEAN' THEN CASE WHEN (j->>'$.anomaly_score') = 'true' THEN 1.0 ELSE 0.0 END WHEN json_type(j, '$.anomaly_score') = 'VARCHAR' THEN TRY_CAST(trim((j->>'$.anomaly_score')) AS DOUBLE) END::DOUBLE END)::DOUBLE AS anomaly_score
FROM p WHERE j IS NOT NULL
