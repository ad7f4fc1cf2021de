"""Cleaning and validated-table jobs against their reference SQL."""

import pytest

from eligo.plans import cleaning_jobs, reference_sql
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("clean_customers", cleaning_jobs.clean_customers, reference_sql.CLEAN_CUSTOMERS),
    ("clean_claims", cleaning_jobs.clean_claims, reference_sql.CLEAN_CLAIMS),
    ("clean_regions", cleaning_jobs.clean_regions, reference_sql.CLEAN_REGIONS),
    ("clean_product_rules", cleaning_jobs.clean_product_rules, reference_sql.CLEAN_PRODUCT_RULES),
    ("clean_kyc", cleaning_jobs.clean_kyc, reference_sql.CLEAN_KYC),
    ("clean_watchlist", cleaning_jobs.clean_watchlist, reference_sql.CLEAN_WATCHLIST),
    ("validated_customers", cleaning_jobs.validated_customers, reference_sql.SILVER_CUSTOMER_MASTER),
    ("validated_claims", cleaning_jobs.validated_claims, reference_sql.SILVER_CLAIMS_HISTORY),
    ("validated_regions", cleaning_jobs.validated_regions, reference_sql.SILVER_REGION_MAPPING),
    ("validated_rules", cleaning_jobs.validated_rules, reference_sql.SILVER_PRODUCT_FAMILY_RULES),
    ("validated_kyc", cleaning_jobs.validated_kyc, reference_sql.SILVER_KYC_RECORDS),
    ("validated_watchlist", cleaning_jobs.validated_watchlist, reference_sql.SILVER_WATCHLIST),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)
