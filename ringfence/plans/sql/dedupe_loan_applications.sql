SELECT application_id, any_value(submitted_at) AS submitted_at, any_value(loaded_at) AS loaded_at,
       any_value(is_fraud) AS is_fraud, count(*) AS copies
FROM loan_applications GROUP BY application_id
