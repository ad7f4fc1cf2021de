"""Jobs over the policy register: decide requested policies, weigh the insured sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.operators import decisions, policies
from eligo.plans.decisions import AS_OF, profile_defaults
from eligo.plans.silver import validated
from eligo.session import run_folder
from eligo.sources.tables import read_table

REGISTER = "policy_register"


def policy_request_decisions(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF,
                             target: str | None = None) -> DataFrame:
    """Decide each requested policy by its customer's decision and the rules of its
    product family, counting the rules that fail on each threshold.

    Requests whose customer is not validated go to ``rejects`` under ``target``.
    The rules are reduced to their distinct thresholds and the requests to the
    thresholds they reach; both small tables are written first, so that Spark
    knows their size before it joins them with the requests."""
    target = target or run_folder(spark, "policy-requests")
    decided = decisions.evaluate(profile_defaults(spark, folder, as_of))
    policies.requests(read_table(spark, folder, REGISTER), decided).write.parquet(f"{target}/requests")
    asked = spark.read.parquet(f"{target}/requests")
    asked.filter(F.col("decision_status").isNull()).select(
        "policy_no", "customer_id", "product_family", "sum_assured", F.lit("unknown_customer").alias("reason")) \
        .write.parquet(f"{target}/rejects")
    policies.rule_sets(validated(spark, folder, feeds.PRODUCT_FAMILY_RULES)).write.parquet(f"{target}/rule_sets")
    sets = spark.read.parquet(f"{target}/rule_sets")
    cells = policies.to_limits(asked.filter(F.col("decision_status").isNotNull()), sets)
    policies.rule_failures(cells, sets).write.parquet(f"{target}/failures")
    return policies.decide_requests(cells, spark.read.parquet(f"{target}/failures"))


def portfolio_exposure(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Insured sums of active policies by product family, region risk and today's
    decision on their customer, with all subtotals."""
    decided = decisions.evaluate(profile_defaults(spark, folder, as_of))
    return policies.exposure(read_table(spark, folder, REGISTER), decided)
