"""Jobs over JSON feeds stored as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.session import run_folder
from eligo.sources import documents
from eligo.sources.tables import read_feed


def json_key_inventory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the JSON feeds as documents under ``target`` and list every key that they
    carry, with the type of its values and whether cleaning reads it."""
    target = target or run_folder(spark, "documents")
    out = None
    for feed in feeds.JSON_FEEDS:
        documents.store(read_feed(spark, folder, feed), feed, f"{target}/{feed.name}")
        found = documents.keys(spark.read.parquet(f"{target}/{feed.name}")) \
            .select(F.lit(feed.name).alias("feed"), "*", F.col("key").isin(*feed.fields).alias("used"))
        out = found if out is None else out.unionByName(found)
    return out
