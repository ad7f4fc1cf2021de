"""Business reports over the validated tables and the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eligo.operators import decisions as dec

HOT_CLAIMS = 1000


def kyc_level_distribution(kyc: DataFrame) -> DataFrame:
    """KYC level texts with counts and whether the level refers."""
    refers = F.upper(F.col("kyc_level")).isin(*dec.REFER_KYC_LEVELS) | F.col("kyc_level").isNull()
    return kyc.groupBy("kyc_level").agg(F.count(F.lit(1)).alias("customers")) \
        .withColumn("refers", refers)


def orphan_claims(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product family: claims whose customer_id matches no customer."""
    # Reduce claims to (customer, family) counts first: a fleet customer with a
    # large share of claims becomes a handful of rows before the join.
    per_customer = claims.groupBy("customer_id", "product_family").agg(F.count(F.lit(1)).alias("n"))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    joined = per_customer.join(known, "customer_id", "left")
    orphan = F.col("known").isNull()
    return joined.groupBy("product_family").agg(
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_claims"),
        F.sum(F.when(orphan & (F.col("customer_id") == ""), F.col("n")).otherwise(0)).alias("blank_customer"),
        F.sum("n").alias("all_claims"),
    )


def decision_summary(decisions: DataFrame) -> DataFrame:
    """Decisions per family and status, with the share of the family."""
    counts = decisions.groupBy("product_family", "decision_status").agg(
        F.count(F.lit(1)).alias("decisions"))
    family = Window.partitionBy("product_family")
    return counts.withColumn("share", F.col("decisions") / F.sum("decisions").over(family))


def branch_counts(evaluated: DataFrame, hot_claims: int = HOT_CLAIMS) -> DataFrame:
    """Customers per cascade branch, and those with more than ``hot_claims`` claims."""
    return evaluated.groupBy("branch", "decision_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("past_claims_count") > hot_claims, 1)).alias("hot"),
    )


def unmapped_cities(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Customer cities that match no region city exactly, with a hint whether
    one matches after trimming spaces and ignoring case."""
    per_city = customers.groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
    region_cities = regions.select("city").distinct()
    unmapped = per_city.join(region_cities, "city", "left_anti")
    loose = regions.select(F.upper(F.trim("city")).alias("loose")).distinct() \
        .withColumn("near_match", F.lit(True))
    return unmapped.join(loose, F.upper(F.trim(unmapped["city"])) == loose["loose"], "left") \
        .select("city", "customers", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))


def claims_by_family_month(claims: DataFrame) -> DataFrame:
    """Claims per family and month: count, amount, fraud flags, customers."""
    return claims.groupBy("product_family", F.trunc("claim_date", "month").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.try_sum("claim_amount").cast("decimal(38,0)").alias("total_amount"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_claims"),
        F.countDistinct("customer_id").alias("customers"),
    )


def watchlist_hits(watchlist: DataFrame, customers: DataFrame) -> DataFrame:
    """Flagged entries per source and reason, and those that are known customers."""
    flagged = watchlist.filter(F.col("on_watchlist"))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    return flagged.join(known, "customer_id", "left").groupBy("source", "watch_reason").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count(F.col("known")).alias("known"),
    )


def region_risk_conflicts(regions: DataFrame) -> DataFrame:
    """Cities with more than one risk text, with the risk decisions use."""
    best = F.max(F.struct(dec.risk_rank(F.col("risk_flag")).alias("rank"), F.col("risk_flag").alias("risk")))
    return regions.groupBy("city").agg(
        F.count(F.lit(1)).alias("regions"),
        F.countDistinct("risk_flag").alias("risks"),
        best.getField("risk").alias("chosen"),
    ).filter(F.col("risks") > 1)


def top_claimants(claims: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customer ids with most current claims (ties by id), ranked 1..k.

    Uses a global ordered limit, which Spark runs as a per-partition top-k
    followed by one merge of k rows per partition.
    """
    counts = dec.claims_per_customer(claims).filter(F.col("customer_id") != "")
    top = counts.orderBy(F.col("total_claims").desc(), F.col("customer_id").asc()).limit(k)
    known = customers.select("customer_id", F.lit(True).alias("known"))
    flagged = top.join(known, "customer_id", "left")
    # The k rows become one sorted array; its positions are the ranks.
    order = F.struct((-F.col("total_claims")).alias("o"), "customer_id", "total_claims",
                     F.coalesce(F.col("known"), F.lit(False)).alias("known"))
    ranked = flagged.agg(F.sort_array(F.collect_list(order)).alias("top")) \
        .select(F.posexplode("top").alias("pos", "row"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "row.customer_id",
                         "row.total_claims", "row.known")


def claim_velocity(claims: DataFrame) -> DataFrame:
    """Per customer and claim day: claims that day and in the trailing 30 and
    90 days (day itself included).

    Claims are first reduced to one row per (customer, day), so the window
    over a customer holds at most one row per calendar day, however many
    claims a fleet customer files.
    """
    daily = claims.filter(F.col("claim_date").isNotNull()) \
        .groupBy("customer_id", "claim_date").agg(F.count(F.lit(1)).alias("claims"))
    day = F.unix_date("claim_date")
    per_customer = Window.partitionBy("customer_id").orderBy(day)
    return daily.select(
        "customer_id", "claim_date", "claims",
        F.sum("claims").over(per_customer.rangeBetween(-29, 0)).alias("claims_30d"),
        F.sum("claims").over(per_customer.rangeBetween(-89, 0)).alias("claims_90d"),
    )


def kyc_expiry(kyc: DataFrame, as_of, horizon_days: int) -> DataFrame:
    """Per KYC level text: rows, those completed more than ``horizon_days``
    before ``as_of``, those without a readable completion date, and the oldest
    completion date."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), horizon_days)
    return kyc.groupBy("kyc_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("kyc_completed_on") < cutoff, 1)).alias("expired"),
        F.count(F.when(F.col("kyc_completed_on").isNull(), 1)).alias("missing_date"),
        F.min("kyc_completed_on").alias("oldest"),
    )
