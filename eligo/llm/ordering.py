"""Rows in the order of a key, spread over partitions by ranges of the key."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_range(df: DataFrame, key: str, count: int, name: str = "range") -> DataFrame:
    """Add the int column ``name``: which of up to ``count`` ranges of the numeric
    ``key`` a row lies in, ranges ascending with the key and about equal in rows.

    The bounds are approximate quantiles of the key alone, one double for each
    range; they decide only where a row is worked on.
    """
    shares = [i / count for i in range(1, count)]
    inner = df.select(F.col(key).cast("double").alias("k")).approxQuantile("k", shares, 0.2 / count) if shares else []
    bounds = [float("-inf"), *sorted(set(inner)), float("inf")]
    if len(bounds) == 2:
        return df.withColumn(name, F.lit(0))
    placed = Bucketizer(splits=bounds, inputCol="_key", outputCol="_range").transform(
        df.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))))
    return placed.withColumn(name, F.col("_range").cast("int")).drop("_key", "_range")
