WITH d AS (SELECT DISTINCT * FROM loan_applications),
u AS (
  SELECT DISTINCT 'region' AS col, region AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND region IS NOT NULL
  UNION ALL SELECT DISTINCT 'employment_type' AS col, employment_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND employment_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'email_domain' AS col, email_domain AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND email_domain IS NOT NULL
  UNION ALL SELECT DISTINCT 'phone_type' AS col, phone_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND phone_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'loan_type' AS col, loan_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND loan_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'browser_type' AS col, browser_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND browser_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'os_type' AS col, os_type AS v FROM d WHERE submitted_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AND os_type IS NOT NULL
), v AS (SELECT col, v, (row_number() OVER (PARTITION BY col ORDER BY v) - 1)::INTEGER AS code FROM u)
SELECT d.application_id,
       (CASE WHEN d.region IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'region' AND v.v = d.region), -1) END)::INTEGER AS region,
       (CASE WHEN d.employment_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'employment_type' AND v.v = d.employment_type), -1) END)::INTEGER AS employment_type,
       (CASE WHEN d.email_domain IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'email_domain' AND v.v = d.email_domain), -1) END)::INTEGER AS email_domain,
       (CASE WHEN d.phone_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'phone_type' AND v.v = d.phone_type), -1) END)::INTEGER AS phone_type,
       (CASE WHEN d.loan_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'loan_type' AND v.v = d.loan_type), -1) END)::INTEGER AS loan_type,
       (CASE WHEN d.browser_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'browser_type' AND v.v = d.browser_type), -1) END)::INTEGER AS browser_type,
       (CASE WHEN d.os_type IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE col = 'os_type' AND v.v = d.os_type), -1) END)::INTEGER AS os_type
FROM d
