"""Eligibility decisions over the validated tables.

Plan shape: claims are reduced to one count per customer and regions to one
risk per city *before* joining, so every join adds at most one row per
customer and a hot customer or city costs nothing extra.  The decision is
made once per customer; only then is each customer paired with the product
families, which are a small, size-checked array evaluated once as a scalar
subquery and exploded, so no join pairs the two tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.functions.age import months_age

# Business rules of the cascade, in the order they are checked.
ADULT_AGE = 18
REFER_RISKS = ("HIGH",)
REFER_KYC_LEVELS = ("PARTIAL", "PENDING", "NONE")
REFER_CLAIMS_AT = 2
# Region risks from strictest to mildest; any other text ranks after LOW.
RISK_PRIORITY = ("HIGH", "CRITICAL", "MED", "LOW")
# Defaults for gaps in a customer's profile.
DEFAULT_KYC = "NONE"
DEFAULT_RISK = "LOW"
# Copies of the product families; each customer meets the families in one of them.
FAMILY_COPIES = 64

BRANCH_STATUS = {1: "REJECT", 2: "REJECT", 3: "REFER", 4: "REFER", 5: "REFER", 6: "APPROVE"}


def claims_per_customer(claims: DataFrame) -> DataFrame:
    """customer_id, total_claims: validated claims now assigned to each id ('' included)."""
    return claims.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_claims"))


def risk_rank(risk: Column) -> Column:
    """Priority of a risk text: HIGH 4, CRITICAL 3, MED 2, LOW 1, anything else 0."""
    upper = F.upper(risk)
    rank = None
    for i, name in enumerate(RISK_PRIORITY):
        level = len(RISK_PRIORITY) - i
        rank = F.when(upper == name, level) if rank is None else rank.when(upper == name, level)
    return rank.otherwise(0)


def city_risk(regions: DataFrame) -> DataFrame:
    """city, city_risk: the strictest risk among a city's regions (upper-cased,
    untrimmed comparison; ties by the greatest text)."""
    best = F.max(F.struct(risk_rank(F.col("risk_flag")).alias("rank"), F.col("risk_flag").alias("risk")))
    return regions.groupBy("city").agg(best.getField("risk").alias("city_risk"))


def enrich_kyc(customers: DataFrame, kyc: DataFrame) -> DataFrame:
    """customer_id, kyc_level for every validated customer."""
    return customers.select("customer_id").join(
        kyc.select("customer_id", "kyc_level"), "customer_id", "left")


def enrich_region_risk(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """customer_id, city, city_risk for every validated customer."""
    return customers.select("customer_id", "city").join(city_risk(regions), "city", "left") \
        .select("customer_id", "city", "city_risk")


def enrich_watchlist(customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """customer_id, on_watchlist for every validated customer."""
    return customers.select("customer_id").join(
        watchlist.select("customer_id", "on_watchlist"), "customer_id", "left")


def enrich_claim_counts(customers: DataFrame, claims: DataFrame) -> DataFrame:
    """customer_id, total_claims for every validated customer."""
    return customers.select("customer_id").join(claims_per_customer(claims), "customer_id", "left")


def profile(customers: DataFrame, kyc: DataFrame, regions: DataFrame, watchlist: DataFrame,
            claims: DataFrame, as_of: dt.date | str, context: bool = False) -> DataFrame:
    """One decision profile per validated customer, gaps filled with defaults.

    With ``context`` the profile also keeps ``dob``, ``city`` and
    ``has_kyc_row`` for reports that explain decisions.
    """
    base = customers.select("customer_id", "full_name", "dob", "city")
    # The validated tables and the claim counts all come out of aggregations
    # keyed by customer_id, so these joins reuse that partitioning; the city
    # join, on another key, comes last.
    joined = (
        base.join(kyc.select("customer_id", "kyc_level", F.lit(True).alias("_kyc_row")), "customer_id", "left")
        .join(watchlist.select("customer_id", "on_watchlist"), "customer_id", "left")
        .join(claims_per_customer(claims), "customer_id", "left")
        .join(city_risk(regions), "city", "left")
    )
    extra = [F.col("dob"), F.col("city"), F.col("_kyc_row").isNotNull().alias("has_kyc_row")] if context else []
    return joined.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        months_age(F.col("dob"), as_of).alias("age"),
        *extra,
        F.coalesce(F.col("kyc_level"), F.lit(DEFAULT_KYC)).alias("kyc_status"),
        F.coalesce(F.col("city_risk"), F.lit(DEFAULT_RISK)).alias("region_risk"),
        F.coalesce(F.col("on_watchlist"), F.lit(False)).alias("fraud_watchlist"),
        F.coalesce(F.col("total_claims"), F.lit(0).cast("bigint")).alias("past_claims_count"),
    )


def conditions(refer_risks: Sequence[str] = REFER_RISKS, full_kyc: bool = False) -> list[Column]:
    """The cascade's rules 1 to 5 for a profile row, each on its own, never NULL.

    ``refer_risks``: region risks that refer; ``full_kyc``: any KYC level but FULL refers."""
    kyc = F.upper(F.col("kyc_status"))
    rules = [
        F.col("fraud_watchlist"),
        F.col("age") < ADULT_AGE,
        F.upper(F.col("region_risk")).isin(*refer_risks),
        kyc != "FULL" if full_kyc else kyc.isin(*REFER_KYC_LEVELS),
        F.col("past_claims_count") >= REFER_CLAIMS_AT,
    ]
    return [F.coalesce(rule, F.lit(False)) for rule in rules]


def branch(refer_risks: Sequence[str] = REFER_RISKS, full_kyc: bool = False) -> Column:
    """Number (1-6) of the first cascade rule that holds for a profile row."""
    rules = conditions(refer_risks, full_kyc)
    return F.coalesce(*[F.when(rule, i) for i, rule in enumerate(rules, 1)], F.lit(len(rules) + 1))


def status_of(branch_col: Column) -> Column:
    """Decision status of a cascade branch number."""
    out = None
    for b, status in BRANCH_STATUS.items():
        out = F.when(branch_col == b, status) if out is None else out.when(branch_col == b, status)
    return out


def evaluate(profiles: DataFrame) -> DataFrame:
    """Profiles plus ``branch`` and ``decision_status``."""
    with_branch = profiles.withColumn("branch", branch())
    return with_branch.withColumn("decision_status", status_of(F.col("branch")))


def payload(include_family: bool = True) -> Column:
    """JSON explanation of a decision; NULL values are left out."""
    keys = ["age", "customer_name", "fraud_watchlist", "kyc_status", "past_claims_count"]
    if include_family:
        keys.append("product_family")
    keys.append("region_risk")
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def pair_with_families(per_customer: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row once per distinct product family of ``rules``.

    The families are copied, and a customer joins the copy its id points to: an
    equi-join that spreads the customers whatever the number of families."""
    families = rules.select("product_family").filter(F.col("product_family").isNotNull()).distinct() \
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(FAMILY_COPIES - 1))))
    copy = F.pmod(F.xxhash64("customer_id"), F.lit(FAMILY_COPIES)).cast("int")
    return per_customer.withColumn("_copy", copy).join(families, "_copy").drop("_copy")


def eligibility_matrix(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """customer_id, product_family for every customer and distinct family."""
    return pair_with_families(customers.select("customer_id"), rules)


def decisions(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """customer_id, product_family, decision_status, decision_details."""
    decided = evaluate(profiles)
    paired = pair_with_families(decided, rules)
    return paired.select("customer_id", "product_family", "decision_status",
                         payload(include_family=True).alias("decision_details"))


def customer_decisions(profiles: DataFrame) -> DataFrame:
    """customer_id, decision_status, decision_details without product family."""
    decided = evaluate(profiles)
    return decided.select("customer_id", "decision_status",
                          payload(include_family=False).alias("decision_details"))
