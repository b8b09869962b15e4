SELECT application_id, submitted_at, loaded_at, is_fraud, loaded_at::DATE AS load_date
FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) AS rn
      FROM loan_applications)
WHERE rn = 1
