"""Validated (silver) tables rebuilt from the landed history.

Rebuilding from bronze in one pass equals applying every load run in order,
because the per-key reduction in :mod:`eligo.operators.upsert` is
associative.  Incremental maintenance of the same tables is in
:mod:`eligo.streaming.silver`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.feeds import Feed
from eligo.operators import cleaning, upsert
from eligo.sources.tables import read_feed


def value_columns(feed: Feed) -> list[str]:
    return [c for c in feed.fields if c != feed.key]


def landed(spark: SparkSession, folder: str, feed: Feed,
           before: dt.datetime | str | None = None) -> DataFrame:
    rows = read_feed(spark, folder, feed)
    if before is not None:
        rows = rows.filter(F.col("ingestion_timestamp") < F.lit(str(before)).cast("timestamp_ntz"))
    return rows


def cleaned(spark: SparkSession, folder: str, feed: Feed,
            before: dt.datetime | str | None = None) -> DataFrame:
    return cleaning.clean(landed(spark, folder, feed, before), feed)


def state_from_cleaned(rows: DataFrame, feed: Feed) -> DataFrame:
    """Final validated rows (with ``_version``) from cleaned rows of all runs."""
    latest = upsert.latest_versions(rows, [feed.key], value_columns(feed),
                                    accepted=F.col("reject_reason").isNull())
    return latest.select(feed.key, *value_columns(feed), "file_name",
                         F.col("first_loaded").alias("validated_timestamp"), upsert.VERSION)


def validated(spark: SparkSession, folder: str, feed: Feed,
              before: dt.datetime | str | None = None) -> DataFrame:
    """The validated table of ``feed``: key, fields, file_name, validated_timestamp."""
    return state_from_cleaned(cleaned(spark, folder, feed, before), feed).drop(upsert.VERSION)


def validated_tables(spark: SparkSession, folder: str,
                     before: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    return {f.name: validated(spark, folder, f, before) for f in feeds.FEEDS}


def validated_from_landed(landed_rows: DataFrame, feed: Feed) -> DataFrame:
    """The validated table of ``feed`` from any landed rows (payload,
    file_name, ingestion_timestamp), such as a bronze store."""
    return state_from_cleaned(cleaning.clean(landed_rows, feed), feed).drop(upsert.VERSION)
