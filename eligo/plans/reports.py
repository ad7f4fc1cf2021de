"""Audit and business report jobs over a data folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.functions import json as fjson
from eligo.functions.age import months_age
from eligo.operators import audit, reports
from eligo.operators import decisions as dec
from eligo.plans import decisions as dec_jobs
from eligo.plans.silver import cleaned, landed, validated

# Default evaluation dates of the reports.
AS_OF = dec_jobs.AS_OF
EARLIER_AS_OF = "2025-12-01"
STATE_AS_OF = "2025-07-01 00:00:00"


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept and dropped as blank per CSV feed."""
    return _union([audit.blank_counts(landed(spark, folder, f), f) for f in feeds.CSV_FEEDS])


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: load time, records, blanks, rejects, accepted, keys, repeats."""
    return _union([audit.file_audit(landed(spark, folder, f), f) for f in feeds.FEEDS])


def rejects_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per feed, file and reason, with the least rejected record."""
    return _union([audit.rejects_summary(cleaned(spark, folder, f), f) for f in feeds.FEEDS])


def duplicate_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that arrived in two or more differing cleaned versions."""
    return _union([audit.key_versions(cleaned(spark, folder, f), f) for f in feeds.FEEDS])


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded over a day after their name's time, with keys they set back."""
    return _union([audit.late_files(landed(spark, folder, f), cleaned(spark, folder, f), f)
                   for f in feeds.FEEDS])


def ingest_skip_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed JSON records with their repeat count and whether they
    are one well-formed object ('good') or not ('malformed')."""
    parts = []
    for f in feeds.JSON_FEEDS:
        rows = landed(spark, folder, f).filter(F.col("json_payload").isNotNull())
        distinct = rows.groupBy("file_name", "json_payload", "ingestion_timestamp").agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(distinct.select(
            F.lit(f.name).alias("feed"), "file_name", "json_payload", "ingestion_timestamp", "n",
            F.when(fjson.document(F.col("json_payload")).isNotNull(), "good")
            .otherwise("malformed").alias("status")))
    return _union(parts)


def kyc_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current KYC level spellings with counts and whether they refer."""
    return reports.kyc_level_distribution(validated(spark, folder, feeds.KYC_RECORDS))


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims per family whose customer is unknown or blank."""
    return reports.orphan_claims(validated(spark, folder, feeds.CLAIMS_HISTORY),
                                 validated(spark, folder, feeds.CUSTOMER_MASTER))


def decision_summary(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Decisions per product family and status with their share of the family."""
    return reports.decision_summary(dec_jobs.eligibility_decisions(spark, folder, as_of))


def decision_branch_counts(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Customers per cascade rule that decided them, and how many are heavy claimants."""
    evaluated = dec.evaluate(dec_jobs.profile_defaults(spark, folder, as_of))
    return reports.branch_counts(evaluated).select(
        F.col("branch").cast("int"), "decision_status", "customers", "hot")


def decision_changes_between_dates(spark: SparkSession, folder: str,
                                   old_as_of: dt.date | str = EARLIER_AS_OF,
                                   new_as_of: dt.date | str = AS_OF) -> DataFrame:
    """Customers whose cascade branch differs between two evaluation dates
    over the same validated data (for example customers coming of age)."""
    t = {f.name: validated(spark, folder, f) for f in feeds.FEEDS}
    p = dec.profile(t["customer_master"], t["kyc_records"], t["region_mapping"], t["watchlist"],
                    t["claims_history"], new_as_of, context=True)
    p = p.withColumn("new_age", F.col("age")).withColumn("new_branch", dec.branch())
    p = p.withColumn("age", months_age(F.col("dob"), old_as_of)).withColumn("old_branch", dec.branch())
    changed = p.filter(F.col("old_branch") != F.col("new_branch"))
    return changed.select(
        "customer_id",
        dec.status_of(F.col("old_branch")).alias("old_status"),
        dec.status_of(F.col("new_branch")).alias("new_status"),
        F.col("old_branch").cast("int"), F.col("new_branch").cast("int"),
        F.col("age").alias("old_age"), "new_age",
    )


def unmapped_city_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cities with no region (so LOW risk), and whether one nearly matches."""
    return reports.unmapped_cities(validated(spark, folder, feeds.CUSTOMER_MASTER),
                                   validated(spark, folder, feeds.REGION_MAPPING))


def claims_summary_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims per family and month: count, amount, fraud flags, customers."""
    return reports.claims_by_family_month(validated(spark, folder, feeds.CLAIMS_HISTORY))


def watchlist_hits_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged watchlist entries per source and reason, and how many are customers."""
    return reports.watchlist_hits(validated(spark, folder, feeds.WATCHLIST),
                                  validated(spark, folder, feeds.CUSTOMER_MASTER))


def region_risk_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose regions disagree on risk, with the risk decisions use."""
    return reports.region_risk_conflicts(validated(spark, folder, feeds.REGION_MAPPING))


def top_claimants(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the most current claims, ranked."""
    return reports.top_claimants(validated(spark, folder, feeds.CLAIMS_HISTORY),
                                 validated(spark, folder, feeds.CUSTOMER_MASTER), k)


def customers_missing_kyc(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Customers referred only because their KYC is missing or incomplete."""
    t = {f.name: validated(spark, folder, f) for f in feeds.FEEDS}
    p = dec.profile(t["customer_master"], t["kyc_records"], t["region_mapping"], t["watchlist"],
                    t["claims_history"], as_of, context=True)
    return dec.evaluate(p).filter(F.col("branch") == 4).select(
        "customer_id", "kyc_status", "has_kyc_row", "city")


def silver_state_as_of(spark: SparkSession, folder: str,
                       as_of: dt.datetime | str = STATE_AS_OF) -> DataFrame:
    """The validated customer table as it stood at ``as_of``, rebuilt from the
    rows loaded strictly before it."""
    return validated(spark, folder, feeds.CUSTOMER_MASTER, before=as_of).drop("validated_timestamp")


def rejects_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per feed, load day and reason, to follow data quality over time."""
    return _union([audit.rejects_by_day(cleaned(spark, folder, f), f) for f in feeds.FEEDS])


def claim_velocity_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per customer and claim day with trailing 30- and 90-day counts,
    to spot bursts of claims for fraud review."""
    return reports.claim_velocity(validated(spark, folder, feeds.CLAIMS_HISTORY))


# Default re-verification horizon of KYC checks, in days.
KYC_HORIZON_DAYS = 730


def kyc_expiry_report(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF,
                      horizon_days: int = KYC_HORIZON_DAYS) -> DataFrame:
    """KYC records due for re-verification per level, to plan the work."""
    return reports.kyc_expiry(validated(spark, folder, feeds.KYC_RECORDS), as_of, horizon_days)
