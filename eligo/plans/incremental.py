"""Validated tables maintained incrementally from a landed table.

Each job streams the feed's landed (bronze) table with a checkpoint, so only
rows not yet processed are read, cleans and upserts them batch by batch,
writes rejects with file name and reason, and returns the validated table.
Runs with no new rows start no batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.feeds import Feed
from eligo.session import run_folder
from eligo.streaming import silver as silver_stream


def maintain(spark: SparkSession, folder: str, feed: Feed, workdir: str | None = None) -> DataFrame:
    """Apply the feed's landed rows not yet processed to the validated table
    kept under ``workdir`` and return that table."""
    workdir = workdir or run_folder(spark, f"validated-{feed.name}")
    # a pattern, so that a table may be one file or a folder of files
    silver_stream.run(spark, feed, f"{folder}/{feed.table}.parque[t]", workdir)
    return silver_stream.read_table(spark, feed, workdir)


def silver_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Validated customers kept current from the landed customer rows."""
    return maintain(spark, folder, feeds.CUSTOMER_MASTER)


def silver_claims_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validated claims kept current from the landed claim rows."""
    return maintain(spark, folder, feeds.CLAIMS_HISTORY)


def silver_region_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Validated regions kept current from the landed region rows."""
    return maintain(spark, folder, feeds.REGION_MAPPING)


def silver_product_family_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Validated product rules kept current from the landed rule rows."""
    return maintain(spark, folder, feeds.PRODUCT_FAMILY_RULES)


def silver_kyc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validated KYC records kept current from the landed KYC documents."""
    return maintain(spark, folder, feeds.KYC_RECORDS)


def silver_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Validated watchlist kept current from the landed watchlist documents."""
    return maintain(spark, folder, feeds.WATCHLIST)
