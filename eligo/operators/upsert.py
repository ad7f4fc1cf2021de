"""Keyed upserts (type-1, no history, never delete).

A version of a key is ordered by (ingestion_timestamp, file_name, record): a
later load run wins, and within one run the greatest file name and record
text.  Reducing a batch of any number of load runs to its greatest version
per key is associative, so applying runs one at a time or all at once gives
the same table.  That lets the batch rebuild and the stream share this code.

The reduction is one aggregation per key (partial aggregation before the
shuffle), so a hot key costs one row per map task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "_version"


def _micros(col: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (NTZ) timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(col))


def _version() -> Column:
    return F.struct("ingestion_timestamp", "file_name", "record")


def latest_versions(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                    accepted: Column | None = None) -> DataFrame:
    """Per key: the values of its greatest version, the ``_version`` itself,
    the file and time of the first load run that carried the key.

    Within the first run the greatest (file_name, record) names the file,
    as it would have won that run.  Only rows where ``accepted`` holds take
    part; it is applied inside the aggregation rather than as a filter in
    front of it, so costly cleaning expressions are evaluated once per row.
    """
    ok = F.lit(True) if accepted is None else accepted
    version = F.when(ok, _version())
    first_run = F.when(ok, F.struct((-_micros("ingestion_timestamp")).alias("t"), "file_name", "record"))
    return (
        rows.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*values), version).alias("_v"),
            F.max(version).alias(VERSION),
            F.max_by("file_name", first_run).alias("file_name"),
            F.min(F.when(ok, F.col("ingestion_timestamp"))).alias("first_loaded"),
        )
        .filter(F.col(VERSION).isNotNull())
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "file_name",
                "first_loaded", VERSION)
    )


def combine(states: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One validated row per key from the rows that several batches gave it:
    the values of the greatest ``_version``, file and time of the first load run.
    The order of the batches, and a batch read twice, make no difference."""
    first = F.struct((-_micros("validated_timestamp")).alias("t"), "file_name")
    return (
        states.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*values), VERSION).alias("_v"),
            F.max_by("file_name", first).alias("file_name"),
            F.min("validated_timestamp").alias("validated_timestamp"),
            F.max(VERSION).alias(VERSION),
        )
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "file_name", "validated_timestamp", VERSION)
    )


def merge(target: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str],
          insert_only: Sequence[str] = ()) -> DataFrame:
    """Upsert ``changes`` into ``target`` by ``keys``.

    A matched key takes every value of the change when the change's
    ``_version`` is newer (NULLs overwrite too); an older or equal change,
    such as a replayed batch, leaves the row alone.  ``insert_only`` columns
    keep the value of the row that first inserted the key.  Unmatched target
    rows stay; nothing is deleted.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    c = changes.withColumn("_in_c", F.lit(True)).alias("c")
    joined = t.join(c, on=list(keys), how="full_outer")
    in_t = F.col("t._in_t").isNotNull()
    take = F.col("c._in_c").isNotNull() & (~in_t | (F.col(f"c.{VERSION}") > F.col(f"t.{VERSION}")))
    return joined.select(
        *keys,
        *[F.when(take, F.col(f"c.{v}")).otherwise(F.col(f"t.{v}")).alias(v) for v in values],
        *[F.when(in_t, F.col(f"t.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in insert_only],
        F.when(take, F.col(f"c.{VERSION}")).otherwise(F.col(f"t.{VERSION}")).alias(VERSION),
    )
