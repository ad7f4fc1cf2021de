"""Jobs over the policy register, the past and the rules, against their reference SQL."""

import pytest

from eligo.plans import history, history_sql, policies, policy_sql, rule_changes, rule_changes_sql
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("policy_request_decisions", policies.policy_request_decisions, policy_sql.POLICY_REQUEST_DECISIONS),
    ("portfolio_exposure", policies.portfolio_exposure, policy_sql.PORTFOLIO_EXPOSURE),
    ("customer_profile_history", history.customer_profile_history, history_sql.CUSTOMER_PROFILE_HISTORY),
    ("claim_features_as_known", history.claim_features_as_known, history_sql.CLAIM_FEATURES_AS_KNOWN),
    ("decision_reason_codes", rule_changes.decision_reason_codes, rule_changes_sql.DECISION_REASON_CODES),
    ("simulate_rule_changes", rule_changes.simulate_rule_changes, rule_changes_sql.SIMULATE_RULE_CHANGES),
    ("region_risk_drift", rule_changes.region_risk_drift, rule_changes_sql.REGION_RISK_DRIFT),
    ("applicant_recovery_by_rule", rule_changes.applicant_recovery_by_rule, rule_changes_sql.APPLICANT_RECOVERY_BY_RULE),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)
