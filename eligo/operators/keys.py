"""Consecutive surrogate keys at scale.

A global ``row_number()`` with no partition runs in one task.  Instead the
rows are range-partitioned on the ordering columns, sorted inside their
partitions and written once with their places, which fixes the sampled range
boundaries.  Each partition's rows are counted into a table of one row per
partition (so it is broadcast), and a key is the partition's offset plus the
row's position inside it.  The result equals a global row number in that order,
for one shuffle of the rows.  Equal ordering values always land in one
partition, so ties stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.session import run_folder

PLACE = "_key_place"  # partition and position of a row, as monotonically_increasing_id gives them
PARTITION = "_key_partition"
POSITION_BITS = 33
FILE_ROWS = 250_000  # a file is read by one task or a few, so large partitions are written as several


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_order(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The rows in ascending ``order`` (NULLs first), within partitions and from one to the next."""
    sort = [F.col(c).asc_nulls_first() for c in order]
    return df.repartitionByRange(_partitions(df, partitions), *sort).sortWithinPartitions(*sort)


def number_rows(df: DataFrame, key: str, start: Column | int = 1) -> DataFrame:
    """Add ``key`` numbering rows from ``start`` in the order in which they stand."""
    spark = df.sparkSession
    folder = run_folder(spark, "numbered")
    placed = df.withColumn(PLACE, F.monotonically_increasing_id())
    placed.write.option("maxRecordsPerFile", FILE_ROWS).parquet(folder)
    rows = spark.read.schema(placed.schema).parquet(folder).withColumn(PARTITION, F.shiftright(PLACE, POSITION_BITS))
    sizes = rows.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is bounded by the partition count.
    before = F.sum("_size").over(Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    offsets = sizes.select(PARTITION, before.alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    position = F.col(PLACE).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return rows.join(F.broadcast(offsets), PARTITION) \
        .select(*df.columns, (base + F.col("_offset") + position).cast("bigint").alias(key))


def repeated(df: DataFrame, times: str, copy: str) -> DataFrame:
    """Each row ``times`` times, one after the other; ``copy`` counts them from 1."""
    return df.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times))))


def consecutive_keys(df: DataFrame, order: Sequence[str], key: str, start: Column | int = 1,
                     weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering rows from ``start`` in ascending ``order``
    (NULLs first).  With ``weight``, each row stands for that many numbers and
    gets the first of its run."""
    rows = in_order(df, order, partitions)
    if weight is None:
        return number_rows(rows, key, start)
    return number_rows(repeated(rows, weight, "_copy"), key, start).filter(F.col("_copy") == 1).drop("_copy")
