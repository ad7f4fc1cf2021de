"""What was known about customers at any past moment, from the landed history.

A table's state changes for a key only in a load run that carries it, and the
run's greatest (file name, record) wins.  So one row per key and load run is the
whole history of a key; load runs bound how many there are, however often a key
was sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTS = {"customer": ("dob", "city"), "kyc": ("kyc_level",), "watchlist": ("on_watchlist",)}


def changes(cleaned: DataFrame, facts: Sequence[str], name: str) -> DataFrame:
    """customer_id, at, ``name``: the facts that each load run gave a customer."""
    version = F.when(F.col("reject_reason").isNull(), F.struct("file_name", "record"))
    return cleaned.groupBy("customer_id", F.col("ingestion_timestamp").alias("at")).agg(
        F.max_by(F.struct(*facts), version).alias(name), F.max(version).alias("version")) \
        .filter(F.col("version").isNotNull()).drop("version")


def states(customers: DataFrame, kyc: DataFrame, watchlist: DataFrame) -> DataFrame:
    """customer_id, at, until and the structs ``customer``, ``kyc``, ``watchlist``: all
    three tables' facts from each change of any of them until the next.  A struct is
    NULL while its table lacks the customer."""
    tables = dict(zip(FACTS, (customers, kyc, watchlist)))
    events = None
    for name, cleaned in tables.items():
        found = changes(cleaned, FACTS[name], name)
        events = found if events is None else events.unionByName(found, allowMissingColumns=True)
    moments = events.groupBy("customer_id", "at").agg(*[F.first(name, ignorenulls=True).alias(name) for name in FACTS])
    ordered = Window.partitionBy("customer_id").orderBy("at")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return moments.select("customer_id", "at", F.lead("at").over(ordered).alias("until"),
                          *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in FACTS])


def profile_periods(history: DataFrame) -> DataFrame:
    """The longest periods in which a known customer's facts stay the same."""
    ordered = Window.partitionBy("customer_id").orderBy("at")
    facts = F.struct(*[F.col(f"{table}.{fact}").alias(fact) for table, own in FACTS.items() for fact in own])
    known = history.filter(F.col("customer").isNotNull()).withColumn("facts", facts)
    before = F.lag("facts").over(ordered)
    starts = known.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("facts"))).filter("starts")
    return starts.select("customer_id", F.col("at").alias("valid_from"), F.lead("at").over(ordered).alias("valid_to"), "facts.*")


def first_landed_claims(cleaned_claims: DataFrame) -> DataFrame:
    """Each claim as it first landed, with ``filed_at``, and its latest fraud label."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingestion_timestamp"))
    first = F.when(F.col("reject_reason").isNull(), F.struct((-micros).alias("t"), "file_name", "record"))
    values = F.struct(F.col("ingestion_timestamp").alias("filed_at"), "customer_id", "claim_date", "claim_amount", "product_family")
    latest = F.when(F.col("reject_reason").isNull(), F.struct("ingestion_timestamp", "file_name", "record"))
    return cleaned_claims.groupBy("claim_id").agg(F.max_by(values, first).alias("v"), F.max(first).alias("first"), F.max_by("is_fraud", latest).alias("is_fraud")) \
        .filter(F.col("first").isNotNull()).select("claim_id", "v.*", "is_fraud")


def earlier_claims(filed: DataFrame) -> DataFrame:
    """Claims and amounts filed before each load run, per customer: one row per run, so a
    customer with very many claims still has few."""
    before = Window.partitionBy("customer_id").orderBy("filed_at").rowsBetween(Window.unboundedPreceding, -1)
    return filed.filter(F.trim("customer_id") != "").groupBy("customer_id", "filed_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("claim_amount").cast("decimal(38,0)").alias("amount")) \
        .select("customer_id", "filed_at", F.sum("n").over(before).alias("earlier_claims"),
                F.sum("amount").over(before).cast("decimal(38,0)").alias("earlier_amount"))


def claim_features(filed: DataFrame, history: DataFrame) -> DataFrame:
    """Every claim with what was known of its customer when it was filed.

    Claims meet the history per customer and load run, so the many claims of one
    run share one lookup.  Both are sorted together once, and a run takes the last facts before it."""
    facts = F.struct(*[F.col(f"{table}.{fact}").alias(fact) for table, own in FACTS.items() for fact in own])
    moments = earlier_claims(filed).withColumnRenamed("filed_at", "at").withColumn("filed", F.lit(True))
    known = history.select("customer_id", "at", facts.alias("facts"), F.lit(False).alias("filed"))
    so_far = Window.partitionBy("customer_id").orderBy("at", "filed").rowsBetween(Window.unboundedPreceding, 0)
    context = moments.unionByName(known, allowMissingColumns=True).withColumn("facts", F.last("facts", ignorenulls=True).over(so_far)) \
        .filter("filed").select("customer_id", F.col("at").alias("filed_at"), "earlier_claims", "earlier_amount", "facts.*")
    return filed.join(context, ["customer_id", "filed_at"], "left").select(
        "claim_id", "filed_at", "customer_id", "claim_date", "claim_amount", "product_family", "dob", "city", "kyc_level", "on_watchlist",
        F.coalesce("earlier_claims", F.lit(0)).cast("bigint").alias("earlier_claims"),
        F.coalesce("earlier_amount", F.lit(0)).cast("decimal(38,0)").alias("earlier_amount"), "is_fraud")
