"""Reference SQL (DuckDB dialect) for the jobs that review the decision rules."""

from eligo.plans.reference_sql import CLEAN_REGIONS_CTE, WITH_DECISIONS, WITH_SILVER

_STATUS = "CASE WHEN {b} <= 2 THEN 'REJECT' WHEN {b} <= 5 THEN 'REFER' ELSE 'APPROVE' END"

DECISION_REASON_CODES = WITH_DECISIONS + f""",
held AS (
  SELECT customer_id, branch, list_filter([
    CASE WHEN fraud_watchlist THEN '1' END, CASE WHEN age < 18 THEN '2' END,
    CASE WHEN upper(region_risk) = 'HIGH' THEN '3' END,
    CASE WHEN upper(kyc_status) IN ('PARTIAL', 'PENDING', 'NONE') THEN '4' END,
    CASE WHEN past_claims_count >= 2 THEN '5' END], lambda x: x IS NOT NULL) AS r FROM decided)
SELECT customer_id, {_STATUS.format(b='branch')} AS decision_status, coalesce(array_to_string(r, ','), '') AS reasons,
       CAST(len(r) AS INTEGER) AS reason_count FROM held
"""

_RANK = "CASE upper({x}) WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 3 WHEN 'MED' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END"

SIMULATE_RULE_CHANGES = WITH_DECISIONS + f""",
scenarios AS (SELECT * FROM (VALUES ('critical', true, false, false, false), ('trimmed', false, true, false, false),
  ('full_kyc', false, false, true, false), ('recent_claims', false, false, false, true), ('all', true, true, true, true))
  AS s (scenario, critical, trimmed, full_kyc, recent)),
trimmed_risk AS (
  SELECT city, arg_max(trim(risk_flag), ({_RANK.format(x='trim(risk_flag)')}, trim(risk_flag))) AS risk
  FROM silver_region_mapping GROUP BY city),
recent AS (SELECT customer_id, count(*) AS n FROM silver_claims_history
  WHERE claim_date BETWEEN DATE '2025-02-01' AND DATE '2026-01-31' GROUP BY customer_id),
changed AS (
  SELECT s.*, d.branch, d.fraud_watchlist, d.age,
         upper(CASE WHEN trimmed THEN coalesce(t.risk, 'LOW') ELSE d.region_risk END) AS risk,
         upper(CASE WHEN trimmed THEN trim(d.kyc_status) ELSE d.kyc_status END) AS kyc,
         CASE WHEN s.recent THEN coalesce(r.n, 0) ELSE d.past_claims_count END AS claims
  FROM scenarios s, decided d JOIN silver_customer_master c USING (customer_id)
  LEFT JOIN trimmed_risk t ON c.city = t.city LEFT JOIN recent r ON r.customer_id = d.customer_id),
moved AS (
  SELECT *, CASE WHEN fraud_watchlist THEN 1 WHEN age < 18 THEN 2 WHEN risk = 'HIGH' OR (critical AND risk = 'CRITICAL') THEN 3
    WHEN CASE WHEN full_kyc THEN kyc <> 'FULL' ELSE kyc IN ('PARTIAL', 'PENDING', 'NONE') END THEN 4
    WHEN claims >= 2 THEN 5 ELSE 6 END AS new_branch FROM changed)
SELECT scenario, {_STATUS.format(b='branch')} AS old_status, {_STATUS.format(b='new_branch')} AS new_status, count(*) AS customers
FROM moved GROUP BY ALL
"""

_ALL_REGIONS = "(SELECT * FROM region_mapping_raw UNION ALL BY NAME SELECT * FROM region_rerating_raw)"


def _regions_before(day: str) -> str:
    return f"""SELECT region_code, city, risk_flag FROM (
      SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY ingestion_timestamp DESC, file_name DESC, record DESC) AS rn
      FROM all_regions WHERE reject_reason IS NULL AND ingestion_timestamp < TIMESTAMP '{day}') WHERE rn = 1"""


REGION_RISK_DRIFT = WITH_SILVER + f""",
all_regions AS ({CLEAN_REGIONS_CTE.replace('region_mapping_raw', _ALL_REGIONS)}),
old AS ({_regions_before('2025-07-01')}), new AS ({_regions_before('2026-02-01')}),
old_risk AS (SELECT city, arg_max(risk_flag, ({_RANK.format(x='risk_flag')}, risk_flag)) AS old_risk FROM old GROUP BY city),
new_risk AS (SELECT city, arg_max(risk_flag, ({_RANK.format(x='risk_flag')}, risk_flag)) AS new_risk FROM new GROUP BY city),
codes AS (
  SELECT region_code, old.city AS a, new.city AS b FROM old FULL JOIN new USING (region_code)
  WHERE (old.city, old.risk_flag) IS DISTINCT FROM (new.city, new.risk_flag)),
drift AS (SELECT * FROM old_risk FULL JOIN new_risk USING (city) WHERE old_risk IS DISTINCT FROM new_risk)
SELECT city, old_risk, new_risk,
       (SELECT string_agg(region_code, ',' ORDER BY region_code) FROM codes WHERE a = city OR b = city) AS rerated_codes,
       (SELECT count(*) FROM silver_customer_master c WHERE c.city = drift.city) AS customers
FROM drift
"""

APPLICANT_RECOVERY_BY_RULE = """
WITH checks AS (
  SELECT raw_app_id, policy_code, check_timestamp AS checked_at, rule_triggered,
         coalesce(eligibility_status = 'Passed', false) AS passes
  FROM eligibility_log WHERE trim(raw_app_id) <> '' AND policy_code IS NOT NULL AND check_timestamp IS NOT NULL),
stops AS (
  SELECT raw_app_id, policy_code, checked_at, rule_triggered FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_app_id, policy_code ORDER BY checked_at, rule_triggered NULLS FIRST) AS rn
    FROM checks WHERE NOT passes) WHERE rn = 1),
ends AS (
  SELECT s.*, (SELECT min(c.checked_at) FROM checks c WHERE c.passes AND c.raw_app_id = s.raw_app_id
               AND c.policy_code = s.policy_code AND c.checked_at > s.checked_at) AS passed_at FROM stops s)
SELECT rule_triggered, count(*) AS stopped, count(passed_at) AS recovered,
       avg(date_diff('microsecond', checked_at, passed_at) / 1e6 / 86400) AS avg_days
FROM ends GROUP BY rule_triggered
"""
