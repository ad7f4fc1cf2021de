"""Reference SQL (DuckDB dialect) for the jobs over the policy register."""

from eligo.plans.reference_sql import WITH_DECISIONS

_STATUS = "CASE WHEN branch <= 2 THEN 'REJECT' WHEN branch <= 5 THEN 'REFER' ELSE 'APPROVE' END"
_RANK = "CASE upper({x}) WHEN 'FULL' THEN 3 WHEN 'PARTIAL' THEN 2 WHEN 'MIN' THEN 1 ELSE 0 END"

POLICY_REQUEST_DECISIONS = WITH_DECISIONS + f""",
asked AS (
  SELECT p.policy_no, p.customer_id, p.product_family, p.sum_assured, d.age, {_RANK.format(x='d.kyc_status')} AS kyc,
         {_STATUS} AS status,
         (SELECT count(*) FROM policy_register h WHERE h.customer_id = p.customer_id
          AND h.product_family = p.product_family AND upper(trim(h.status)) = 'ACTIVE') AS held
  FROM policy_register p JOIN decided d USING (customer_id) WHERE upper(trim(p.status)) = 'REQUESTED'),
checked AS (
  SELECT a.policy_no, r.rule_id, coalesce(r.min_age > a.age, false) AS f1,
         a.kyc < {_RANK.format(x='r.require_kyc_level')} AS f2,
         coalesce(a.held >= r.max_active_policies, false) AS f3,
         coalesce(a.sum_assured > r.sum_assured_threshold, false) AS f4
  FROM asked a JOIN silver_product_family_rules r USING (product_family)),
counts AS (
  SELECT policy_no, count(*) AS rules, count(*) FILTER (WHERE NOT (f1 OR f2 OR f3 OR f4)) AS met,
         count(*) FILTER (WHERE f1) AS c1, count(*) FILTER (WHERE f2) AS c2, count(*) FILTER (WHERE f3) AS c3,
         count(*) FILTER (WHERE f4) AS c4 FROM checked GROUP BY policy_no)
SELECT policy_no, customer_id, product_family, CASE WHEN coalesce(met, 0) = 0 THEN 'REJECT' ELSE status END AS decision_status,
       coalesce(rules, 0) AS rules, coalesce(met, 0) AS rules_met, coalesce(c1, 0) AS fails_age,
       coalesce(c2, 0) AS fails_kyc, coalesce(c3, 0) AS fails_policies, coalesce(c4, 0) AS fails_sum
FROM asked LEFT JOIN counts USING (policy_no)
"""

PORTFOLIO_EXPOSURE = WITH_DECISIONS + f""",
held AS (
  SELECT p.customer_id, p.product_family, coalesce(d.region_risk, 'UNKNOWN') AS region_risk,
         CASE WHEN d.customer_id IS NULL THEN 'UNKNOWN' ELSE {_STATUS} END AS decision_status,
         coalesce(p.sum_assured, 0) AS total
  FROM policy_register p LEFT JOIN decided d USING (customer_id) WHERE upper(trim(p.status)) = 'ACTIVE'),
totals AS (
  SELECT grouping(product_family) AS f, grouping(region_risk) AS r, grouping(decision_status) AS d,
         product_family, region_risk, decision_status, customer_id, count(*) AS n, sum(total) AS total
  FROM held GROUP BY GROUPING SETS (
    (customer_id), (customer_id, product_family), (customer_id, region_risk), (customer_id, decision_status),
    (customer_id, product_family, region_risk), (customer_id, product_family, decision_status),
    (customer_id, region_risk, decision_status), (customer_id, product_family, region_risk, decision_status)))
SELECT concat_ws(',', CASE WHEN f = 0 THEN 'product_family' END, CASE WHEN r = 0 THEN 'region_risk' END,
                 CASE WHEN d = 0 THEN 'decision_status' END) AS grouped_by,
       product_family, region_risk, decision_status, CAST(sum(n) AS BIGINT) AS policies, count(*) AS customers,
       sum(total) AS sum_assured, max(total) AS largest_customer
FROM totals GROUP BY f, r, d, product_family, region_risk, decision_status
"""
