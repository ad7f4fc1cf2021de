"""Jobs that review the decision rules: what holds, what a change would move, whom rules lose."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.operators import cleaning, mart, rule_changes
from eligo.plans.decisions import AS_OF, profile_defaults
from eligo.plans.silver import validated, validated_tables
from eligo.sources.tables import read_feed, read_table

# Claims that count under the scenario of recent claims.
RECENT = ("2025-02-01", "2026-01-31")
# The two load dates between which region risks are compared; rows loaded before them count.
DRIFT = ("2025-07-01 00:00:00", "2026-02-01 00:00:00")
RERATED = "region_rerating_raw"


def decision_reason_codes(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per customer, every cascade rule that holds, so that a referral can be worked in one pass."""
    return rule_changes.reason_codes(profile_defaults(spark, folder, as_of))


def simulate_rule_changes(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Customers that each proposed rule change would move from one decision to another."""
    profiles = rule_changes.profiles_with_alternatives(validated_tables(spark, folder), as_of, *RECENT)
    return rule_changes.moves(profiles)


def region_risk_drift(spark: SparkSession, folder: str, old: str = DRIFT[0], new: str = DRIFT[1]) -> DataFrame:
    """Cities whose chosen risk changed between two load dates, with the region codes behind it."""
    landed = read_feed(spark, folder, feeds.REGION_MAPPING).unionByName(read_table(spark, folder, RERATED))
    before = lambda day: F.col("ingestion_timestamp") < F.lit(day).cast("timestamp_ntz")
    return rule_changes.risk_drift(cleaning.clean(landed, feeds.REGION_MAPPING),
                                   validated(spark, folder, feeds.CUSTOMER_MASTER), before(old), before(new))


def applicant_recovery_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants that each rule stopped, and how many of them later passed for the same policy."""
    return rule_changes.recovery(read_table(spark, folder, "eligibility_log"), mart.PASSED)
