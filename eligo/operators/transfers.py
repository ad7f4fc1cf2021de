"""Customers tied together by claims that were moved from one to another.

Groups are found without pairing up the customers of a claim.  To count direct
links, a customer's largest claim is taken by its number of customers, and only
the smaller ones are looked through, so one claim number that very many
customers share costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eligo.operators.components import components
from eligo.session import run_folder


def shared_claims(claims: DataFrame) -> DataFrame:
    """``claim_id, customer_id, customers, least`` for claims that name several customers:
    each customer once, how many there are, and the first of them."""
    named = claims.where(F.trim("customer_id") != "").select("claim_id", "customer_id").distinct()
    several = (named.groupBy("claim_id").agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("least"))
               .where("customers > 1"))
    return named.join(several, "claim_id")


def direct_links(shared: DataFrame) -> DataFrame:
    """``customer_id, linked, shared_claims``: how many others share a claim with each customer, and how many claims.

    Customers of exactly the same claims are counted as one class with a weight.
    The customers of a class's largest claim are known by number; only those of its
    other claims are looked at, to leave out the ones already counted.
    """
    own = shared.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shared_claims"),
        F.bit_xor(F.xxhash64("claim_id")).alias("one"), F.bit_xor(F.xxhash64("claim_id", F.lit(1))).alias("two"),
        F.max(F.struct("customers", "claim_id")).alias("largest"))
    alike = ["shared_claims", "one", "two"]
    classes = own.groupBy(*alike).agg(F.min("customer_id").alias("class"), F.count(F.lit(1)).alias("weight"),
                                      F.first("largest").alias("largest"))
    places = shared.select("claim_id", F.col("customer_id").alias("class")).join(
        classes.select("class", "weight", "largest", "shared_claims"), "class")
    beyond = places.where("shared_claims > 1 AND claim_id != largest.claim_id").select(
        "claim_id", "class", F.col("largest.claim_id").alias("counted"))
    met = (beyond.join(places.select("claim_id", F.col("class").alias("other"), "weight"), "claim_id")
           .select("class", "counted", "other", "weight").distinct())
    new = met.join(places.select(F.col("claim_id").alias("counted"), F.col("class").alias("other")), ["counted", "other"], "left_anti")
    more = new.groupBy("class").agg(F.sum("weight").alias("more"))
    totals = classes.join(more, "class", "left").select(
        *alike, (F.col("largest.customers") - 1 + F.coalesce("more", F.lit(0))).alias("linked"))
    return own.select("customer_id", *alike).join(totals, alike).select("customer_id", "linked", "shared_claims")


def transfer_groups(claims: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per customer who shares a claim with another: the group of all customers
    reachable over shared claims, and how many of them are on the watchlist.

    ``claims`` holds every accepted version of each claim (``claim_id``, ``customer_id``),
    ``watchlist`` one row per customer (``customer_id``, ``on_watchlist``).  Blank and
    missing customers tie nobody together.
    """
    spark = claims.sparkSession
    path = run_folder(spark, "shared-claims")
    shared_claims(claims).write.parquet(path)
    shared = spark.read.parquet(path)
    members = components(shared.select(F.col("customer_id").alias("a"), F.col("least").alias("b"))) \
        .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    listed = watchlist.where("on_watchlist").select("customer_id", F.lit(1).alias("listed"))
    groups = members.join(listed, "customer_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.count("listed").alias("group_flagged"))
    return direct_links(shared).join(members, "customer_id").join(groups, "group_id").select(
        "customer_id", "group_id", "linked", "shared_claims", "group_customers", "group_flagged")
