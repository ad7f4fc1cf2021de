"""Decision jobs over a data folder: profiles, the rule cascade, the JSON
explanation and the flagship customer x product-family decisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.functions.age import months_age
from eligo.operators import decisions as ops
from eligo.plans.silver import validated

# Default evaluation date of the decision jobs.
AS_OF = "2026-02-01"


def _tables(spark: SparkSession, folder: str, before=None) -> dict[str, DataFrame]:
    return {f.name: validated(spark, folder, f, before) for f in feeds.FEEDS}


def profiles_from(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Decision profiles from a dict of validated tables."""
    return ops.profile(t["customer_master"], t["kyc_records"], t["region_mapping"],
                       t["watchlist"], t["claims_history"], as_of)


def customer_age(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Each validated customer's birth date and age in whole years by month difference."""
    customers = validated(spark, folder, feeds.CUSTOMER_MASTER)
    return customers.select("customer_id", "dob", months_age(customers["dob"], as_of).alias("age"))


def claims_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Current validated claims per customer id ('' included)."""
    return ops.claims_per_customer(validated(spark, folder, feeds.CLAIMS_HISTORY))


def enrich_kyc(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated customer's current KYC level (NULL when none)."""
    return ops.enrich_kyc(validated(spark, folder, feeds.CUSTOMER_MASTER),
                          validated(spark, folder, feeds.KYC_RECORDS))


def enrich_region_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated customer's city and the strictest risk of its regions."""
    return ops.enrich_region_risk(validated(spark, folder, feeds.CUSTOMER_MASTER),
                                  validated(spark, folder, feeds.REGION_MAPPING))


def enrich_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated customer's current watchlist flag (NULL when none)."""
    return ops.enrich_watchlist(validated(spark, folder, feeds.CUSTOMER_MASTER),
                                validated(spark, folder, feeds.WATCHLIST))


def enrich_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated customer's current claim count (NULL when none)."""
    return ops.enrich_claim_counts(validated(spark, folder, feeds.CUSTOMER_MASTER),
                                   validated(spark, folder, feeds.CLAIMS_HISTORY))


def profile_defaults(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """One decision profile per validated customer, gaps filled with defaults."""
    return profiles_from(_tables(spark, folder), as_of)


def evaluate_eligibility(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The first cascade rule that holds per customer and its decision."""
    return ops.evaluate(profile_defaults(spark, folder, as_of)).select(
        "customer_id", "branch", "decision_status")


def eligibility_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every validated customer paired with every distinct product family."""
    return ops.eligibility_matrix(validated(spark, folder, feeds.CUSTOMER_MASTER),
                                  validated(spark, folder, feeds.PRODUCT_FAMILY_RULES))


def decision_payload(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The JSON explanation of each customer and product family decision."""
    return eligibility_decisions(spark, folder, as_of).select(
        "customer_id", "product_family", "decision_details")


def decisions_from(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Decisions per customer and family from a dict of validated tables."""
    return ops.decisions(profiles_from(t, as_of), t["product_family_rules"])


def eligibility_decisions(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF,
                          before: dt.datetime | str | None = None) -> DataFrame:
    """Flagship: one decision per validated customer and product family."""
    return decisions_from(_tables(spark, folder, before), as_of)


def customer_decisions(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """One decision per customer with a six-key explanation (no family)."""
    return ops.customer_decisions(profile_defaults(spark, folder, as_of))
