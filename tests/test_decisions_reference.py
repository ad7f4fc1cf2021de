"""Decision jobs against their reference SQL on the given tables."""

import pytest

from eligo.plans import decisions, reference_sql
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("eligibility_decisions", decisions.eligibility_decisions, reference_sql.ELIGIBILITY_DECISIONS),
    ("evaluate_eligibility", decisions.evaluate_eligibility, reference_sql.EVALUATE_ELIGIBILITY),
    ("profile_defaults", decisions.profile_defaults, reference_sql.PROFILE_DEFAULTS),
    ("customer_age", decisions.customer_age, reference_sql.CUSTOMER_AGE),
    ("claims_per_customer", decisions.claims_per_customer, reference_sql.CLAIMS_PER_CUSTOMER),
    ("enrich_region_risk", decisions.enrich_region_risk, reference_sql.ENRICH_REGION_RISK),
    ("eligibility_matrix", decisions.eligibility_matrix, reference_sql.ELIGIBILITY_MATRIX),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)
