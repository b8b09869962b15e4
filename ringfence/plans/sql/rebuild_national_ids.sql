WITH p AS (
  SELECT applicant_id, national_id,
         CASE WHEN regexp_full_match(national_id, '[0-9]{12}') THEN substr(national_id, 8, 4) END AS serial,
         birth_date, gender
  FROM applicants
), h AS (
  SELECT *,
    strftime(birth_date, '%y%m%d')
    || ((CASE WHEN year(birth_date) BETWEEN 1900 AND 1999 THEN 1
              WHEN year(birth_date) BETWEEN 2000 AND 2099 THEN 3 ELSE 5 END)
        + CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN 0 ELSE 1 END)::VARCHAR
    || serial AS head
  FROM p
), c AS (
  SELECT *,
    (SELECT sum(substr(head, i, 1)::INT * i) FROM range(1, 12) t(i)) % 11 AS s1,
    (SELECT sum(substr(head, i, 1)::INT * (CASE WHEN i <= 9 THEN i + 2 ELSE i - 9 END)) FROM range(1, 12) t(i)) % 11 AS s2
  FROM h
), r AS (
  SELECT applicant_id, national_id,
         CASE WHEN birth_date IS NULL OR gender IS NULL OR serial IS NULL THEN NULL
              ELSE head || (CASE WHEN s1 <> 10 THEN s1 WHEN s2 <> 10 THEN s2 ELSE 0 END)::VARCHAR END AS rebuilt_id
  FROM c
)
SELECT applicant_id, rebuilt_id, CASE WHEN rebuilt_id IS NULL THEN NULL ELSE rebuilt_id = national_id END AS matches
FROM r
