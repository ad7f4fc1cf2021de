"""Landed JSON records stored as documents that can be read by key.

A record is parsed once, when it is stored.  The document is a VARIANT whose usual
keys Spark keeps as columns of their own in the files, so a query that needs a few
keys reads only those.  The exact text stays beside it; it breaks ties between
versions and shows numbers as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.feeds import Feed
from eligo.functions import json as fjson

DOCUMENT = "document"


def store(landed: DataFrame, feed: Feed, path: str) -> None:
    """Write all landed rows of a JSON feed with their ``document``, NULL where the
    record is not exactly one JSON object without repeated keys."""
    landed.withColumn(DOCUMENT, fjson.document(F.col(feed.payload))) \
        .select(DOCUMENT, feed.payload, "file_name", "ingestion_timestamp").write.mode("append").parquet(path)


def keys(documents: DataFrame) -> DataFrame:
    """key, value_type, records, files, first_loaded, last_loaded for every top-level key and type of value.

    Rows are counted per file first, so that a key which every record carries is a
    few rows per file when its files are counted."""
    spark: SparkSession = documents.sparkSession
    held = documents.filter(F.col(DOCUMENT).isNotNull()).select(DOCUMENT, "file_name", "ingestion_timestamp")
    entries = held.lateralJoin(spark.tvf.variant_explode(F.col(DOCUMENT).outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null") \
        .when(kind == "ARRAY", "array").when(kind == "OBJECT", "object").otherwise("number")
    per_file = entries.groupBy("key", named.alias("value_type"), "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingestion_timestamp").alias("first"), F.max("ingestion_timestamp").alias("last"))
    return per_file.groupBy("key", "value_type").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.min("first").alias("first_loaded"), F.max("last").alias("last_loaded"))
