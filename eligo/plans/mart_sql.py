"""Reference SQL (DuckDB dialect) for the star-schema jobs over the views
``eligibility_log`` and ``applicant_dim_loaded``.  Keys come from plain global
``row_number()`` windows, an independent statement of what the bucketed key
assignment must produce."""

WITH_DIMS = """
WITH fresh AS (
  SELECT raw_app_id, app_age, app_income, app_state FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_app_id ORDER BY app_age ASC NULLS FIRST,
                                 app_income ASC NULLS FIRST, app_state ASC NULLS FIRST) AS rn
    FROM eligibility_log
    WHERE raw_app_id IS NOT NULL
      AND raw_app_id NOT IN (SELECT applicant_id FROM applicant_dim_loaded WHERE applicant_id IS NOT NULL))
  WHERE rn = 1),
dim_applicant AS (
  SELECT applicant_key, applicant_id, age, gender, annual_income, location_state, employment_status
  FROM applicant_dim_loaded
  UNION ALL
  SELECT CAST((SELECT coalesce(max(applicant_key), 0) FROM applicant_dim_loaded)
              + row_number() OVER (ORDER BY raw_app_id) AS BIGINT),
         raw_app_id, app_age, CAST(NULL AS VARCHAR), app_income, app_state, CAST(NULL AS VARCHAR)
  FROM fresh),
dim_policy AS (
  SELECT CAST(row_number() OVER (ORDER BY policy_code) AS BIGINT) AS policy_key, policy_code AS policy_id,
         policy_name, CAST(NULL AS VARCHAR) AS policy_type, CAST(NULL AS DECIMAL(15,2)) AS coverage_amount,
         CAST(NULL AS DECIMAL(10,2)) AS base_premium
  FROM (SELECT policy_code, min(policy_title) AS policy_name FROM eligibility_log
        WHERE policy_code IS NOT NULL GROUP BY policy_code)),
dim_rules AS (
  SELECT CAST(row_number() OVER (ORDER BY rule_triggered) AS BIGINT) AS rule_key, CAST(NULL AS VARCHAR) AS rule_id,
         rule_triggered AS rule_name, CAST(NULL AS VARCHAR) AS rule_category,
         CAST(NULL AS VARCHAR) AS rule_description
  FROM (SELECT DISTINCT rule_triggered FROM eligibility_log WHERE rule_triggered IS NOT NULL)),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         dayname(d) AS day_name, monthname(d) AS month_name, CAST(year(d) AS INTEGER) AS calendar_year,
         CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT unnest(generate_series(min(CAST(check_timestamp AS DATE)), max(CAST(check_timestamp AS DATE)),
                                      INTERVAL 1 DAY)) AS d FROM eligibility_log)),
facts AS (
  SELECT a.applicant_key, p.policy_key, r.rule_key,
         CAST(strftime(l.check_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
         CASE WHEN l.eligibility_status = 'Passed' THEN 1 ELSE 0 END AS is_eligible,
         l.processing_speed AS processing_time_ms,
         CAST(NULL AS DECIMAL(5,2)) AS risk_score, CAST(NULL AS INTEGER) AS rule_failure_count
  FROM eligibility_log l
  JOIN dim_applicant a ON l.raw_app_id = a.applicant_id
  JOIN dim_policy p ON l.policy_code = p.policy_id
  JOIN dim_rules r ON l.rule_triggered = r.rule_name)
"""

LOAD_DIM_APPLICANT = WITH_DIMS + "SELECT * FROM dim_applicant"
LOAD_DIM_POLICY = WITH_DIMS + "SELECT * FROM dim_policy"
LOAD_DIM_RULES = WITH_DIMS + "SELECT * FROM dim_rules"
BUILD_DIM_DATE = WITH_DIMS + "SELECT * FROM dim_date"

LOAD_FACT_ELIGIBILITY = WITH_DIMS + """
SELECT CAST(row_number() OVER (ORDER BY applicant_key NULLS FIRST, policy_key NULLS FIRST, rule_key NULLS FIRST,
       date_key NULLS FIRST, is_eligible NULLS FIRST, processing_time_ms NULLS FIRST) AS BIGINT) AS fact_id, *
FROM facts
"""

ASSIGN_SURROGATE_KEYS = """
SELECT raw_app_id, CAST(row_number() OVER (ORDER BY raw_app_id) AS BIGINT) AS surrogate_key
FROM (SELECT DISTINCT raw_app_id FROM eligibility_log WHERE raw_app_id IS NOT NULL)
"""

NEW_DIMENSION_MEMBERS = """
SELECT raw_app_id AS applicant_id, count(*) AS checks FROM eligibility_log
WHERE raw_app_id IS NOT NULL
  AND raw_app_id NOT IN (SELECT applicant_id FROM applicant_dim_loaded WHERE applicant_id IS NOT NULL)
GROUP BY raw_app_id
"""

RESOLVE_SURROGATE_KEYS = WITH_DIMS + """
SELECT applicant_key, policy_key, rule_key, count(*) AS rows FROM facts GROUP BY ALL
"""

DISTINCT_MEMBERS = """
SELECT 'applicant' AS kind, raw_app_id AS member,
       coalesce(CAST(app_age AS VARCHAR), '') || '|' || coalesce(CAST(app_income AS VARCHAR), '') || '|'
       || coalesce(app_state, '') AS attrs, count(*) AS n
FROM eligibility_log GROUP BY raw_app_id, app_age, app_income, app_state
UNION ALL
SELECT 'policy', policy_code, policy_title, count(*) FROM eligibility_log GROUP BY policy_code, policy_title
"""

DIMENSION_MEMBER_CONFLICTS = """
SELECT 'applicant' AS kind, raw_app_id AS member, count(DISTINCT (app_age, app_income, app_state)) AS versions,
       count(*) AS rows
FROM eligibility_log WHERE raw_app_id IS NOT NULL GROUP BY raw_app_id
HAVING count(DISTINCT (app_age, app_income, app_state)) > 1
UNION ALL
SELECT 'policy', policy_code, count(DISTINCT coalesce(policy_title, chr(0) || 'null')), count(*)
FROM eligibility_log WHERE policy_code IS NOT NULL GROUP BY policy_code
HAVING count(DISTINCT coalesce(policy_title, chr(0) || 'null')) > 1
"""

UNLOADED_LOG_ROWS = WITH_DIMS + """
SELECT reason, count(*) AS rows, count(*) FILTER (WHERE eligibility_status = 'Passed') AS passed FROM (
  SELECT l.*, CASE
    WHEN l.raw_app_id IS NULL OR l.raw_app_id NOT IN (SELECT applicant_id FROM dim_applicant WHERE applicant_id IS NOT NULL) THEN 'no_applicant'
    WHEN l.policy_code IS NULL OR l.policy_code NOT IN (SELECT policy_id FROM dim_policy) THEN 'no_policy'
    WHEN l.rule_triggered IS NULL OR l.rule_triggered NOT IN (SELECT rule_name FROM dim_rules) THEN 'no_rule'
  END AS reason FROM eligibility_log l)
WHERE reason IS NOT NULL GROUP BY reason
"""

ELIGIBILITY_RATE_BY_POLICY_MONTH = WITH_DIMS + """
SELECT p.policy_id, CAST(date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
       count(*) AS checks, CAST(sum(f.is_eligible) AS BIGINT) AS passed, sum(f.is_eligible) / count(*) AS pass_rate
FROM facts f JOIN dim_policy p USING (policy_key) GROUP BY ALL
"""

ELIGIBILITY_RATE_BY_STATE = WITH_DIMS + """
SELECT a.location_state, d.calendar_year, d.quarter, count(*) AS checks,
       CAST(sum(f.is_eligible) AS BIGINT) AS passed, sum(f.is_eligible) / count(*) AS pass_rate,
       count(DISTINCT f.applicant_key) AS applicants
FROM facts f JOIN dim_applicant a USING (applicant_key) JOIN dim_date d USING (date_key) GROUP BY ALL
"""

RULE_TRIGGER_TOP_K = """
SELECT policy_code, CAST(rank AS INTEGER) AS rank, rule_triggered, failures FROM (
  SELECT policy_code, rule_triggered, count(*) AS failures,
         row_number() OVER (PARTITION BY policy_code ORDER BY count(*) DESC, rule_triggered) AS rank
  FROM eligibility_log
  WHERE policy_code IS NOT NULL AND rule_triggered IS NOT NULL
    AND (eligibility_status IS NULL OR eligibility_status <> 'Passed')
  GROUP BY policy_code, rule_triggered)
WHERE rank <= 3
"""

STAR_SCHEMA_MONTHLY_LOADS = """
SELECT load_id, policy_id, CAST(sum(copies) AS BIGINT) AS facts,
       CAST(sum(CASE WHEN eligibility_status = 'Passed' THEN copies ELSE 0 END) AS BIGINT) AS eligible,
       count(DISTINCT raw_app_id) AS applicants, CAST(sum(copies) AS BIGINT) AS fact_ids
FROM (
  SELECT coalesce(strftime(check_timestamp, '%Y-%m'), 'undated') AS load_id, policy_code AS policy_id, eligibility_status, raw_app_id,
         greatest(1, (SELECT count(*) FROM applicant_dim_loaded d WHERE d.applicant_id = l.raw_app_id)) AS copies
  FROM eligibility_log l
  WHERE raw_app_id IS NOT NULL AND policy_code IS NOT NULL AND rule_triggered IS NOT NULL)
GROUP BY load_id, policy_id
"""
