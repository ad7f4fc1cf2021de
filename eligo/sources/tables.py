"""Access to the landed tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eligo.feeds import Feed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """The landed rows of ``feed``: payload, file_name, ingestion_timestamp."""
    return read_table(spark, folder, feed.table)
