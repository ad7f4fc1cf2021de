"""Keyed tables that grow by merges and know what each merge changed.

A merge reads the stored rows of the buckets that its keys fall into, tells new,
changed and equal rows apart, and appends only the new and changed ones.  What it
writes depends on the batch alone.  A reader takes the last appended row of each key.
Every tenth merge also gathers the ten before it into one folder, every hundredth
the last hundred, and so on, so readers open few folders and a row is written
again once per power of ten, however large the table is.

Merges are numbered from 0 and one at a time.  Merge ``n`` reads only what came
before it, so repeating it after a failure rewrites its own folder and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.sources import fs

GATHERED = 10
BUCKETS = 16
KINDS = ("inserted", "updated", "unchanged")
_HIDDEN = "_merge int, _bucket int"


def _path(root: str, width: int, last: int) -> str:
    """The folder of the ``width`` merges up to ``last``."""
    return f"{root}/merges={width}/last={last:012d}"


def _folders(spark: SparkSession, root: str, below: int) -> list[str]:
    """As few folders as hold all merges before ``below``."""
    found, last = [], below - 1
    while last >= 0:
        width = 1
        while (last + 1) % (width * GATHERED) == 0 and fs.exists(spark, f"{_path(root, width * GATHERED, last)}/_SUCCESS"):
            width *= GATHERED
        found.append(_path(root, width, last))
        last -= width
    return found


def _newest(rows: DataFrame, key: str) -> DataFrame:
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), "_merge").alias("row")).select(key, "row.*")


def _rows(spark: SparkSession, root: str, schema: str, below: int) -> DataFrame:
    folders = _folders(spark, root, below)
    if not folders:
        return spark.createDataFrame([], f"{schema}, {_HIDDEN}")
    # every folder is read from its own root, so that its buckets are pruned as partitions
    parts = [spark.read.schema(f"{schema}, {_HIDDEN}").parquet(folder) for folder in folders]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write(rows: DataFrame, path: str) -> None:
    """One folder per bucket; large buckets are split over several files, small ones share a task."""
    rows.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)


def read(spark: SparkSession, root: str, key: str, schema: str, merges: int) -> DataFrame:
    """The table as it stood after its first ``merges`` merges."""
    return _newest(_rows(spark, root, schema, merges), key).drop("_merge", "_bucket")


def merge(batch: DataFrame, root: str, key: str, fields: Sequence[str], number: int,
          insert_only: Sequence[str] = (), buckets: int = BUCKETS) -> dict[str, int]:
    """Merge ``batch`` (one row per ``key``) into the table under ``root``; return how
    many keys were inserted, updated and unchanged.

    A key is updated when any of ``fields`` differs, NULL being equal to NULL.
    ``insert_only`` columns keep the value they had when the key was inserted.
    ``buckets`` stays the same for the life of a table."""
    spark = batch.sparkSession
    columns = [key, *fields, *insert_only]
    schema = ", ".join(f"`{c}` {batch.schema[c].dataType.simpleString()}" for c in columns)
    new = batch.select(*columns, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket"))
    stored = _rows(spark, root, schema, number)
    if number:
        touched = [r[0] for r in new.select("_bucket").distinct().collect()]  # at most ``buckets`` numbers
        stored = _newest(stored.filter(F.col("_bucket").isin(touched)), key)
    old = stored.select(key, F.struct(*fields, *insert_only).alias("old"))
    differs = ~F.struct(*fields).eqNullSafe(F.struct(*[F.col(f"old.{c}") for c in fields]))
    kind = F.when(F.col("old").isNull(), "inserted").when(differs, "updated").otherwise("unchanged")
    kept = [F.when(F.col("old").isNull(), F.col(c)).otherwise(F.col(f"old.{c}")).alias(c) for c in insert_only]
    judged = new.join(old, key, "left").select(key, *fields, *kept, "_bucket", F.lit(number).alias("_merge"), kind.alias("kind")).persist()
    try:
        counts = {r.kind: r.n for r in judged.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        _write(judged.filter(F.col("kind") != "unchanged").drop("kind"), _path(root, 1, number))
    finally:
        judged.unpersist()
    width = GATHERED
    while (number + 1) % width == 0:
        parts = [_path(root, width // GATHERED, number - i * width // GATHERED) for i in range(GATHERED)]
        rows = spark.read.schema(f"{schema}, {_HIDDEN}")
        gathered = rows.parquet(parts[0])
        for part in parts[1:]:
            gathered = gathered.unionByName(rows.parquet(part))
        _write(_newest(gathered, key), _path(root, width, number))
        width *= GATHERED
    return {k: counts.get(k, 0) for k in KINDS}
