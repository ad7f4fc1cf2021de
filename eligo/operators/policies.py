"""Policies that customers hold or ask for, weighed against product rules and decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank of a KYC level; any other level, and none, is 0.
KYC_RANKS = {"FULL": 3, "PARTIAL": 2, "MIN": 1}
FAILURES = ("fails_age", "fails_kyc", "fails_policies", "fails_sum")
UNKNOWN = "UNKNOWN"


def has_status(status: str) -> Column:
    """Policies of one status, whatever its case and outer spaces."""
    return F.coalesce(F.upper(F.trim("status")) == status, F.lit(False))


def kyc_rank(level: Column) -> Column:
    rank = F.lit(0)
    for name, value in KYC_RANKS.items():
        rank = F.when(F.upper(level) == name, value).otherwise(rank)
    return rank


def requests(register: DataFrame, decided: DataFrame) -> DataFrame:
    """Every requested policy with its customer's decision, age, KYC rank and
    active policies of the same family.  ``decision_status`` is NULL for unknown customers."""
    held = register.filter(has_status("ACTIVE")).groupBy("customer_id", "product_family") \
        .agg(F.count(F.lit(1)).alias("held"))
    people = decided.select("customer_id", "decision_status", "age", kyc_rank(F.col("kyc_status")).alias("kyc"))
    return register.filter(has_status("REQUESTED")) \
        .select("policy_no", "customer_id", "product_family", "sum_assured") \
        .join(held, ["customer_id", "product_family"], "left").join(people, "customer_id", "left") \
        .withColumn("held", F.coalesce("held", F.lit(0)))


def rule_sets(rules: DataFrame) -> DataFrame:
    """The distinct threshold combinations of each product family and how many rules share them."""
    return rules.filter(F.col("product_family").isNotNull()).groupBy(
        "product_family", "min_age", kyc_rank(F.col("require_kyc_level")).alias("need_kyc"), "max_active_policies",
        F.col("sum_assured_threshold").cast("decimal(38,2)").alias("threshold")).agg(F.count(F.lit(1)).alias("n"))


def _reached(value: Column, limits: Column, below: bool = False) -> Column:
    """The greatest of the sorted ``limits`` that ``value`` reaches (or, ``below``,
    exceeds), one less than the least if it reaches none.  Values between the same
    two limits fail the same rules, so this stands for all of them."""
    met = F.array_max(F.filter(limits, lambda x: x < value if below else x <= value))
    return F.when(value.isNotNull(), F.coalesce(met, F.get(limits, F.lit(0)) - 1))


def to_limits(asked: DataFrame, sets: DataFrame) -> DataFrame:
    """Replace each request's numbers by the rule limits that they reach, and name the combination in ``cell``."""
    limits = sets.groupBy("product_family").agg(*[
        F.sort_array(F.collect_set(c)).alias(f"{c}_limits") for c in ("min_age", "max_active_policies", "threshold")])
    reached = asked.join(limits, "product_family", "left").select(
        "policy_no", "customer_id", "product_family", "decision_status", "kyc",
        _reached(F.col("age"), F.col("min_age_limits")).alias("age"),
        _reached(F.col("held"), F.col("max_active_policies_limits")).alias("held"),
        _reached(F.col("sum_assured"), F.col("threshold_limits"), below=True).alias("sum"))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("age", "kyc", "held", "sum", "product_family")]
    return reached.withColumn("cell", F.concat_ws("|", *parts))


def rule_failures(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """For each distinct ``cell``, the rules of its family, how many are met, and
    how many fail on each threshold.  Cells are as many as the rules tell apart,
    however many requests there are."""
    fails = [F.col("min_age") > F.col("age"), F.col("kyc") < F.col("need_kyc"),
             F.col("max_active_policies") <= F.col("held"), F.col("threshold") <= F.col("sum")]
    fails = [F.coalesce(f, F.lit(False)) for f in fails]
    passed = ~(fails[0] | fails[1] | fails[2] | fails[3])
    distinct = cells.filter(F.col("product_family").isNotNull()).select("cell", "product_family", "age", "kyc", "held", "sum").distinct()
    total = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return distinct.join(sets, "product_family").groupBy("cell").agg(
        F.sum("n").alias("rules"), total(passed).alias("rules_met"),
        *[total(f).alias(name) for f, name in zip(fails, FAILURES)])


def decide_requests(cells: DataFrame, failures: DataFrame) -> DataFrame:
    """The customer's decision for each request, REJECT where no rule of its family is met."""
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rules", "rules_met", *FAILURES)]
    return cells.join(failures, "cell", "left").select(
        "policy_no", "customer_id", "product_family", "decision_status", *counts,
    ).withColumn("decision_status", F.when(F.col("rules_met") == 0, "REJECT").otherwise(F.col("decision_status")))


def exposure(register: DataFrame, decided: DataFrame) -> DataFrame:
    """Policies, customers and sums of active policies for every subset of family, risk and decision.

    Policies are first reduced to one row per customer and family, so that
    counting distinct customers needs no further grouping by customer."""
    people = decided.select("customer_id", "region_risk", "decision_status")
    per_family = register.filter(has_status("ACTIVE")).groupBy("customer_id", "product_family").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("sum_assured", F.lit(0))).cast("decimal(38,2)").alias("total")) \
        .join(people, "customer_id", "left") \
        .withColumns({c: F.coalesce(c, F.lit(UNKNOWN)) for c in ("region_risk", "decision_status")})
    per_customer = per_family.groupBy("customer_id", "region_risk", "decision_status").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(38,2)").alias("total"))
    measures = [F.sum("n").alias("policies"), F.count(F.lit(1)).alias("customers"),
                F.sum("total").cast("decimal(38,2)").alias("sum_assured"), F.max("total").alias("largest_customer")]
    parts = []
    for rows, family in ((per_family, ["product_family"]), (per_customer, [])):
        sets = [[*family, *more] for more in ([], ["region_risk"], ["decision_status"], ["region_risk", "decision_status"])]
        columns = [*family, "region_risk", "decision_status"]
        named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in columns]).alias("grouped_by")
        totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(named, *measures)
        parts.append(totals if family else totals.withColumn("product_family", F.lit(None).cast("string")))
    return parts[0].unionByName(parts[1]).select(
        "grouped_by", "product_family", "region_risk", "decision_status",
        "policies", "customers", "sum_assured", "largest_customer")
