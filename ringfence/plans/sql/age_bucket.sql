SELECT application_id,
       (CASE WHEN age > 17 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1
             WHEN age > 35 AND age <= 45 THEN 2 WHEN age > 45 AND age <= 55 THEN 3
             WHEN age > 55 AND age <= 71 THEN 4 END)::INTEGER AS age_bucket
FROM (SELECT DISTINCT * FROM loan_applications)
