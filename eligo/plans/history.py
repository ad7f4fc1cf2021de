"""Jobs that look back: what the validated tables held at past moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.operators import history
from eligo.plans.silver import cleaned


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return history.states(*[cleaned(spark, folder, f) for f in (feeds.CUSTOMER_MASTER, feeds.KYC_RECORDS, feeds.WATCHLIST)])


def customer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each period in which the personal facts behind a customer's decisions stayed the same."""
    return history.profile_periods(_states(spark, folder))


def claim_features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with what was known about its customer when it first landed, and
    its final fraud label, to train models that don't look ahead."""
    filed = history.first_landed_claims(cleaned(spark, folder, feeds.CLAIMS_HISTORY))
    return history.claim_features(filed, _states(spark, folder))
