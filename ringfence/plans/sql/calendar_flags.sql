SELECT application_id,
       (CASE WHEN application_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END)::BIGINT AS night_application_flag,
       (CASE WHEN application_weekday IN (5, 6) THEN 1 ELSE 0 END)::BIGINT AS weekend_flag
FROM (SELECT DISTINCT * FROM loan_applications)
