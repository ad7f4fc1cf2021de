"""Audit and report jobs against their reference SQL on the given tables."""

import pytest

from eligo.plans import decisions, reference_sql, reports
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("customer_decisions", decisions.customer_decisions, reference_sql.CUSTOMER_DECISIONS),
    ("decision_payload", decisions.decision_payload, reference_sql.DECISION_PAYLOAD),
    ("enrich_kyc", decisions.enrich_kyc, reference_sql.ENRICH_KYC),
    ("enrich_watchlist", decisions.enrich_watchlist, reference_sql.ENRICH_WATCHLIST),
    ("enrich_claim_counts", decisions.enrich_claim_counts, reference_sql.ENRICH_CLAIM_COUNTS),
    ("drop_blank_lines", reports.drop_blank_lines, reference_sql.DROP_BLANK_LINES),
    ("feed_file_audit", reports.feed_file_audit, reference_sql.FEED_FILE_AUDIT),
    ("rejects_report", reports.rejects_report, reference_sql.REJECTS_REPORT),
    ("duplicate_key_versions", reports.duplicate_key_versions, reference_sql.DUPLICATE_KEY_VERSIONS),
    ("late_file_report", reports.late_file_report, reference_sql.LATE_FILE_REPORT),
    ("ingest_skip_malformed", reports.ingest_skip_malformed, reference_sql.INGEST_SKIP_MALFORMED),
    ("kyc_level_distribution", reports.kyc_level_distribution, reference_sql.KYC_LEVEL_DISTRIBUTION),
    ("orphan_claims", reports.orphan_claims, reference_sql.ORPHAN_CLAIMS),
    ("decision_summary", reports.decision_summary, reference_sql.DECISION_SUMMARY),
    ("decision_branch_counts", reports.decision_branch_counts, reference_sql.DECISION_BRANCH_COUNTS),
    ("decision_changes_between_dates", reports.decision_changes_between_dates,
     reference_sql.DECISION_CHANGES_BETWEEN_DATES),
    ("unmapped_city_customers", reports.unmapped_city_customers, reference_sql.UNMAPPED_CITY_CUSTOMERS),
    ("claims_summary_by_family", reports.claims_summary_by_family, reference_sql.CLAIMS_SUMMARY_BY_FAMILY),
    ("watchlist_hits_by_source", reports.watchlist_hits_by_source, reference_sql.WATCHLIST_HITS_BY_SOURCE),
    ("region_risk_conflicts", reports.region_risk_conflicts, reference_sql.REGION_RISK_CONFLICTS),
    ("top_claimants", reports.top_claimants, reference_sql.TOP_CLAIMANTS),
    ("customers_missing_kyc", reports.customers_missing_kyc, reference_sql.CUSTOMERS_MISSING_KYC),
    ("silver_state_as_of", reports.silver_state_as_of, reference_sql.SILVER_STATE_AS_OF),
    ("rejects_trend_by_day", reports.rejects_trend_by_day, reference_sql.REJECTS_TREND_BY_DAY),
    ("claim_velocity_by_customer", reports.claim_velocity_by_customer,
     reference_sql.CLAIM_VELOCITY_BY_CUSTOMER),
    ("kyc_expiry_report", reports.kyc_expiry_report, reference_sql.KYC_EXPIRY_REPORT),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)
