"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.session import run_folder


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of each node on its smallest neighbour."""
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b`` of one
    ordered type, such as numbers or text); ``component`` is the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes.  No step
    gathers a node's neighbours: each takes their minimum and joins it back, so
    a node with very many links is spread like any other rows.  Every step is
    written to the shared folder, which also cuts the lineage.
    """
    spark: SparkSession = links.sparkSession
    folder = run_folder(spark, "components")
    kind = dict(links.dtypes)["a"]
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    for step in range(200):
        path = f"{folder}/{step}"
        now.write.parquet(path)
        now = spark.read.schema(f"a {kind}, b {kind}").parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        seen = state
        now = _stars(_stars(now, larger=True), larger=False)
    raise RuntimeError("components did not settle")
