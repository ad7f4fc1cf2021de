"""A manifest of a document table: Merkle trees of eight branches, one for each
language and one over their roots, with a proof for every document.

Documents are numbered in tree order and worked on in blocks of neighbours.  A
block derives every node that lies wholly inside it.  What its documents' proofs
lack beyond that is the union of a few siblings along its two edges; the block
fetches those once, derives the nodes its proofs share, and writes each proof out.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.operators.keys import consecutive_keys
from eligo.session import run_folder

FAN = 8          # children of a node
LIFT = 4         # levels that one pass derives
BLOCK = FAN ** LIFT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree long, size long, level int, place long, digest string, open boolean"
_PATH = "array<struct<before: string, after: string>>"


def record_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """SHA-256 of a record: each field as UTF-8 length, colon and value, null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, from the leaf up and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _parent(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _across(size: int, level: int) -> int:
    """Nodes of a level in a tree of ``size`` leaves."""
    return -(-size // FAN ** level)


def _derive(nodes: pa.Table) -> pa.Table:
    """All nodes that follow from the given ones; ``open`` marks those whose parent doesn't."""
    trees: dict[tuple[int, int], dict[int, dict[int, str]]] = defaultdict(lambda: defaultdict(dict))
    for tree, size, level, place, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "size", "level", "place", "digest"))):
        trees[tree, size][level][place] = digest
    out = []
    for (tree, size), levels in trees.items():
        level = 0
        while level <= max(levels):
            row, across, closed = levels[level], _across(size, level), set()
            for run in {place // FAN for place in row} if across > 1 else ():
                places = range(FAN * run, min(FAN * run + FAN, across))
                if all(p in row for p in places):
                    levels[level + 1][run] = _parent([row[p] for p in places])
                    closed.update(places)
            out += [(tree, size, level, place, digest, place not in closed) for place, digest in row.items()]
            level += 1
    columns = list(zip(*out)) or [()] * 6
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "size", "level", "place", "digest", "open"])


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings that the proofs of leaves ``low`` to ``high`` of a tree need from outside."""
    for batch in batches:
        out = []
        for block, tree, size, low, high in zip(*(c.to_pylist() for c in batch.columns)):
            level = 0
            while _across(size, level) > 1:
                stop = min(_across(size, level), FAN * (high // FAN + 1))
                out += [(block, tree, level, p) for p in (*range(FAN * (low // FAN), low), *range(high + 1, stop))]
                low, high, level = low // FAN, high // FAN, level + 1
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "tree", "level", "place"])


def _proofs_of_tree(leaves: pa.Table, known: dict[int, dict[int, str]]) -> pa.Table:
    """Add ``path`` and ``subroot`` to neighbouring leaves of one tree."""
    positions = np.asarray(leaves["position"])
    size, low, high = leaves["size"][0].as_py(), int(positions[0]), int(positions[-1])
    row, level, steps = leaves["digest"].to_pylist(), 0, []
    while (across := _across(size, level)) > 1:
        start, stop = FAN * (low // FAN), min(across, FAN * (high // FAN + 1))
        outside = known.get(level, {})
        row = [outside[p] for p in range(start, low)] + row + [outside[p] for p in range(high + 1, stop)]
        before, after = [], []
        for i in range(low - start, high - start + 1):
            run = i - i % FAN
            before.append("".join(row[run: i]))
            after.append("".join(row[i + 1: run + FAN]))
        mine = pa.array(positions // FAN ** level - low)
        steps.append(pa.StructArray.from_arrays([pa.array(before, pa.string()).take(mine), pa.array(after, pa.string()).take(mine)], ["before", "after"]))
        row = [_parent(row[i: i + FAN]) for i in range(0, len(row), FAN)]
        low, high, level = low // FAN, high // FAN, level + 1
    count = len(positions)
    kind = pa.struct([("before", pa.string()), ("after", pa.string())])
    by_leaf = (np.arange(count)[:, None] + count * np.arange(level)).ravel()
    values = pa.concat_arrays(steps).take(pa.array(by_leaf)) if steps else pa.array([], kind)
    path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * level, pa.int32()), values)
    return leaves.append_column("path", path).append_column("subroot", pa.array([row[0]] * count, pa.string()))


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    known: dict[int, dict[int, dict[int, str]]] = defaultdict(lambda: defaultdict(dict))
    for tree, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
        known[tree][level][place] = digest
    order = np.lexsort([np.asarray(leaves["position"]), np.asarray(leaves["tree"])])
    leaves = leaves.take(pa.array(order))
    tree = np.asarray(leaves["tree"])
    cuts = [0, *(np.flatnonzero(np.diff(tree)) + 1).tolist(), len(tree)]
    found = [_proofs_of_tree(leaves.slice(a, b - a), known.get(int(tree[a]), {})) for a, b in zip(cuts, cuts[1:])]
    return pa.concat_tables(found).select(["tree", "row", "path", "subroot"])


def _in_trees(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``tree, row, path, subroot`` for rows of ``number, tree, position, size, digest, row``, and all tree roots."""
    spark = rows.sparkSession
    rows.withColumn("block", F.floor(F.col("number") / BLOCK)).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    inside = leaves.select("block", "tree", "size", F.lit(0).alias("level"), F.col("position").alias("place"), "digest") \
        .groupBy("block").applyInArrow(_derive, _NODE).where("open")
    inside.write.parquet(f"{folder}/nodes/pass=0")
    last, step = spark.read.schema(_NODE).parquet(f"{folder}/nodes/pass=0"), 1
    while step == 1 or largest > FAN ** (LIFT * step):
        step += 1
        part = F.floor(F.col("place") * F.pow(F.lit(float(FAN)), F.col("level")) / float(FAN ** (LIFT * step)))
        last.withColumn("part", part).groupBy("tree", "part").applyInArrow(_derive, _NODE).write.parquet(f"{folder}/nodes/pass={step}")
        last = spark.read.schema(_NODE).parquet(f"{folder}/nodes/pass={step}").where("open")
    nodes = spark.read.schema(_NODE).parquet(*[f"{folder}/nodes/pass={s}" for s in range(2, step + 1)])
    spans = leaves.groupBy("block", "tree", "size").agg(F.min("position").alias("low"), F.max("position").alias("high"))
    wanted = spans.mapInArrow(_missing, "block long, tree long, level int, place long")
    fetched = wanted.join(nodes.select("tree", "level", "place", "digest").distinct(), ["tree", "level", "place"])
    kind = leaves.schema["row"].dataType.simpleString()
    proved = leaves.select("block", "tree", "position", "size", "digest", "row").groupBy("block") \
        .cogroup(fetched.groupBy("block")).applyInArrow(_expand, f"tree long, row {kind}, path {_PATH}, subroot string")
    return proved, last.select("tree", F.col("digest").alias("subroot")).distinct()


def proofs(leaves: DataFrame) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to each row of ``leaves`` (``doc_id``, ``lang``, ``leaf``).

    Leaves of a language stand in ascending order of ``doc_id``, equal ones by
    digest; languages follow each other by their bytes.  Null comes first in both.
    Every eight neighbours become one node, the last run of a level however many
    are left, until one node remains.  ``path`` holds for each level, from the
    leaf up, the digests before and after the document's own node in its run.
    Repeated rows are leaves of their own.  Other columns come back as they are,
    except those named like a new one.  An empty table gives an empty result.
    """
    spark = leaves.sparkSession
    folder = run_folder(spark, "merkle")
    leaves = leaves.drop("path", "subroot", "root")
    packed = leaves.select("lang", "doc_id", "leaf", F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    consecutive_keys(packed, ["lang", "doc_id", "leaf"], "number", start=0).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    numbered.groupBy("lang").agg(F.min("number").alias("tree"), F.count("*").alias("size")).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    placed = numbered.join(trees.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))) \
        .select("number", "tree", (F.col("number") - F.col("tree")).alias("position"), "size", F.col("leaf").alias("digest"), "row")
    proved, roots = _in_trees(placed, f"{folder}/languages")
    # the trees' numbers ascend with their languages
    ranked = consecutive_keys(roots, ["tree"], "number", start=0)
    count = trees.count()
    above, _ = _in_trees(ranked.select("number", F.lit(0).cast("long").alias("tree"), F.col("number").alias("position"), F.lit(count).alias("size"),
                                       F.col("subroot").alias("digest"), F.struct("tree").alias("row")), f"{folder}/top")
    above.select("row.tree", F.col("path").alias("above"), F.col("subroot").alias("root")).write.parquet(f"{folder}/above")
    return proved.join(spark.read.parquet(f"{folder}/above"), "tree").select(
        "row.*", F.concat("path", "above").alias("path"), "subroot", "root")
