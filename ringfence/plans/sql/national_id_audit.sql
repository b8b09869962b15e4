WITH p AS (
  SELECT applicant_id, national_id AS n,
         coalesce(regexp_full_match(national_id, '[0-9]{12}'), false) AS ok
  FROM applicants
), s AS (
  SELECT *,
    CASE WHEN ok THEN
      (SELECT sum(TRY_CAST(substr(n, i, 1) AS INT) * i) FROM range(1, 12) t(i)) % 11 END AS s1,
    CASE WHEN ok THEN
      (SELECT sum(TRY_CAST(substr(n, i, 1) AS INT) * (CASE WHEN i <= 9 THEN i + 2 ELSE i - 9 END)) FROM range(1, 12) t(i)) % 11 END AS s2
  FROM p
), e AS (
  SELECT applicant_id, n, ok,
         (CASE WHEN NOT ok THEN NULL WHEN s1 <> 10 THEN s1 WHEN s2 <> 10 THEN s2 ELSE 0 END)::INTEGER AS expected_check
  FROM s
)
SELECT applicant_id, ok AS well_formed, expected_check,
       coalesce(ok AND TRY_CAST(substr(n, 12, 1) AS INT) = expected_check, false) AS check_ok
FROM e
