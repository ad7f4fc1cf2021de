"""Validated tables merged quarter by quarter, with a log of what every merge changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eligo import feeds
from eligo.feeds import Feed
from eligo.operators import audit, cleaning
from eligo.plans.silver import landed, state_from_cleaned, value_columns
from eligo.session import run_folder, side_by_side
from eligo.sources import merged

LOG = "quarter date, inserted bigint, updated bigint, unchanged bigint, rejected bigint"
STAMPS = ("file_name", "validated_timestamp")  # of a key's first merge


def merge_landed(rows: DataFrame, feed: Feed, target: str, number: int, quarter: dt.date) -> None:
    """Merge landed rows of ``feed`` into its validated table under ``target`` as merge
    ``number``; write their rejects and an entry of the log beside it.

    Batches come in the order of their load times.  A batch that comes again changes
    no row of the table."""
    spark = rows.sparkSession
    cleaned = cleaning.clean(rows, feed).persist()
    try:
        counts = merged.merge(state_from_cleaned(cleaned, feed), f"{target}/validated/{feed.name}", feed.key,
                              value_columns(feed), number, STAMPS)
        rejects = f"{target}/rejects/{feed.name}/merge={number}"
        audit.rejects(cleaned, feed).drop("feed").write.mode("overwrite").parquet(rejects)
    finally:
        cleaned.unpersist()
    entry = (quarter, *counts.values(), spark.read.parquet(rejects).count())
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("overwrite").parquet(f"{target}/log/feed={feed.name}/merge={number}")


def read_merged(spark: SparkSession, feed: Feed, target: str, merges: int) -> DataFrame:
    """The validated table of ``feed`` as it stood after its first ``merges`` merges."""
    table = state_from_cleaned(cleaning.clean(landed_like(spark, feed), feed), feed)
    schema = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in (feed.key, *value_columns(feed), *STAMPS))
    return merged.read(spark, f"{target}/validated/{feed.name}", feed.key, schema, merges)


def landed_like(spark: SparkSession, feed: Feed) -> DataFrame:
    return spark.createDataFrame([], f"{feed.payload} string, file_name string, ingestion_timestamp timestamp_ntz")


def merge_log(spark: SparkSession, target: str) -> DataFrame:
    """feed, quarter, inserted, updated, unchanged, rejected, table_rows of every merge under ``target``."""
    entries = spark.read.schema(f"{LOG}, feed string, merge int").parquet(f"{target}/log")
    so_far = Window.partitionBy("feed").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    return entries.select("feed", "quarter", "inserted", "updated", "unchanged", "rejected",
                          F.sum("inserted").over(so_far).alias("table_rows"))


def silver_merge_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the landed rows of each calendar quarter into the six validated tables, and report every merge.

    The feeds don't depend on each other, so they are merged side by side."""
    target = target or run_folder(spark, "merged")

    def merge_feed(feed: Feed) -> None:
        rows = landed(spark, folder, feed)
        quarters = sorted(r.q for r in rows.select(F.trunc("ingestion_timestamp", "quarter").alias("q")).distinct().collect())
        for number, quarter in enumerate(quarters):
            end = dt.date(quarter.year + quarter.month // 10, (quarter.month + 3) % 12, 1)
            loaded = F.col("ingestion_timestamp")
            batch = rows.filter((loaded >= F.lit(str(quarter)).cast("timestamp_ntz")) & (loaded < F.lit(str(end)).cast("timestamp_ntz")))
            merge_landed(batch, feed, target, number, quarter)

    side_by_side(spark, merge_feed, feeds.FEEDS)
    return merge_log(spark, target)
