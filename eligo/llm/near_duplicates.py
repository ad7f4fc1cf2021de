"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets a MinHash signature, cut into several labels.
Each label gives one sorted order of all documents (a tree of the forest), in
which alike documents stand close together and share a long prefix.  Documents
under a common prefix are compared; where a prefix holds too many documents it
is lengthened there, and only there.  Groups that look alike by their
signatures are then compared on their full shingle sets, and only links
confirmed there count.

A longer prefix can part documents that are linked.  Those of such crowded
regions therefore meet a second time, over their rarest shingles: of two linked
documents, each has one of the other's among the few rarest of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm.ordering import shuffle_partitions
from eligo.llm.words import find_words, mix, slices
from eligo.operators.components import components
from eligo.session import run_folder

TREES = 12           # sorted orders
DEPTH = 8            # signature values in a label
FIRST_DEPTH = 2      # values that candidates share at least
PREFIX_BYTES = 1 + 4 * FIRST_DEPTH  # of a label: its tree and first values
REGION = 2048        # documents compared at once; larger regions take a longer prefix
MARGIN = 0.16        # four standard deviations of a similarity estimated from the signature
BUFFERED = 50_000    # rows of a sorted order held by a task
CELL = REGION // 2   # documents of one rare shingle that meet those of another cell at once
COUNTERS = 1 << 18   # shingles are counted by so many of their hashes' values
ID_BITS = 1 << 24    # of the bitmap that tells which texts are wanted

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text, as 64-bit hashes.

    ASCII capitals count as small letters.  A text of fewer words has one
    shingle, its whole word sequence; one without words has none.
    """
    words = find_words(texts)
    h = words.hashes
    count = max(len(h) - size + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = mix(rolled + h[i: i + count])
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a: b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = mix(np.array([whole ^ x]))[0] + np.uint64(1)
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the upper 32 bits of the least hash of a shingle."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, shingles[at: at + 4096]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature``; equal sets have equal digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def _components_of(near: np.ndarray) -> np.ndarray:
    """Component number of each row of a square boolean matrix."""
    found = np.full(len(near), -1)
    for i in range(len(near)):
        if found[i] < 0:
            found[i] = i
            edge = np.flatnonzero(near[i] & (found < 0))
            while len(edge):
                found[edge] = i
                edge = np.flatnonzero(near[edge].any(axis=0) & (found < 0))
    return found


def _regions(prefix: np.ndarray, a: int, b: int, depth: int) -> Iterator[np.ndarray]:
    """Rows of [a, b) compared together; ``prefix[i]`` counts the values row i shares with row i-1."""
    if b - a <= REGION:
        if b - a > 1:
            yield np.arange(a, b)
    elif depth == DEPTH:  # one label: the first row joins every window and so links them
        for at in range(a + 1, b, REGION - 1):
            yield np.concatenate([[a], np.arange(at, min(b, at + REGION - 1))])
    else:
        cuts = [a, *(a + 1 + np.flatnonzero(prefix[a + 1: b] < depth + 1)).tolist(), b]
        for x, y in zip(cuts, cuts[1:]):
            yield from _regions(prefix, x, y, depth + 1)


def _alike(ids: np.ndarray, sizes: np.ndarray, short: np.ndarray, at_least: float) -> Iterator[np.ndarray]:
    """The sorted ids of each group that the rows' shortened signatures join."""
    near = np.empty((len(ids), len(ids)), bool)
    step = max(1, (1 << 23) // (len(ids) * short.shape[1]))
    for i in range(0, len(ids), step):
        near[i: i + step] = (short[i: i + step, None] == short[None]).mean(axis=2) >= at_least - MARGIN
    near &= np.minimum.outer(sizes, sizes) >= at_least * np.maximum.outer(sizes, sizes) - 1e-9
    found = _components_of(near)
    for root in np.unique(found[np.bincount(found, minlength=len(found))[found] > 1]).tolist():
        yield np.sort(ids[found == root])


def _named(groups: list[np.ndarray]) -> pa.RecordBatch:
    """``group, doc_id``, a group's name being a digest of its members."""
    names = [hashlib.blake2b(group.tobytes(), digest_size=16).digest() for group in groups for _ in group]
    return pa.record_batch({"group": pa.array(names, pa.binary()), "doc_id": pa.array(np.concatenate(groups), pa.int64())})


def _as_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def alike_groups(sketched: DataFrame, at_least: float) -> DataFrame:
    """``group, doc_id``: documents under one prefix whose signatures look alike.

    A group has at most REGION documents, and each tree puts a document in one
    group at most.  Documents that were not compared with all others under the
    first prefix come once more, with that prefix for a group.
    """
    spark = sketched.sparkSession

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, TREES, DEPTH)
            short = pa.array([row.tobytes() for row in values.reshape(n, -1).astype(np.uint8)], pa.binary())
            for tree in range(TREES):
                labels = [bytes([tree]) + row.tobytes() for row in values[:, tree].astype(">u4")]
                yield pa.record_batch({"label": pa.array(labels, pa.binary()), "doc_id": batch.column("doc_id"),
                                       "n": batch.column("n_shingles"), "short": short})

    def compare(label: np.ndarray, ids: np.ndarray, sizes: np.ndarray, short: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = (label[1:] == label[:-1])
        tree, values = same[:, 0], same[:, 1:].reshape(len(same), DEPTH, 4).all(axis=2)
        prefix = np.concatenate([[0], np.where(tree, np.cumprod(values, axis=1).sum(axis=1), 0)])
        cuts = np.concatenate([np.flatnonzero(prefix < FIRST_DEPTH), [len(ids)]])
        runs = np.diff(cuts)
        parted = runs > REGION
        parted[[0, -1]] = True  # these may go on outside of what the task holds
        rows = np.repeat(parted, runs)
        yield pa.record_batch({"group": pa.array([row.tobytes() for row in label[rows, :PREFIX_BYTES]], pa.binary()), "doc_id": pa.array(ids[rows], pa.int64())})
        wide = np.flatnonzero(runs > 1)
        groups = [group for a, b in zip(cuts[wide].tolist(), cuts[wide + 1].tolist()) for rows in _regions(prefix, a, b, FIRST_DEPTH)
                  for group in _alike(ids[rows], sizes[rows], short[rows], at_least)]
        if groups:
            yield _named(groups)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def columns(rows: pa.Table) -> tuple:
            return _as_bytes(rows["label"]), np.asarray(rows["doc_id"]), np.asarray(rows["n"]), _as_bytes(rows["short"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BUFFERED:
                label, *rest = columns(pa.Table.from_batches(held))
                head = label[:, :PREFIX_BYTES]
                other = np.flatnonzero((head != head[-1]).any(axis=1))
                end = int(other[-1]) + 1 if len(other) else len(label)  # rows of the last prefix wait for more
                end = end if end >= len(label) // 2 else len(label)
                yield from compare(label[:end], *(x[:end] for x in rest))
                held = pa.Table.from_batches(held).slice(end).to_batches()
        if sum(map(len, held)):
            yield from compare(*columns(pa.Table.from_batches(held)))

    return (sketched.mapInArrow(plant, "label binary, doc_id long, n long, short binary")
            .repartitionByRange(shuffle_partitions(spark), "label").sortWithinPartitions("label")
            .mapInArrow(walk, "group binary, doc_id long").distinct())


def with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, text`` of ``docs`` joined with ``wanted`` by ``doc_id``.

    Most texts are not wanted.  A bitmap of hashed ids, whose size is bounded, sorts
    them out where they are read, so that few texts are shuffled for the join.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS)).alias("place")
    bits = wanted.select(place).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits"))
    likely = docs.select("doc_id", "text", place).withColumn("word", F.floor(F.col("place") / 64)) \
        .join(F.broadcast(bits), "word").where(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1)
    return likely.select("doc_id", "text").join(wanted, "doc_id")


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """For each value of a shingle's upper bits, in how many documents such shingles stand, or a little more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for s in shingle_sets(part.column("text"), size):
                    np.add.at(counts, _counter(s), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"counter": pa.array(seen, pa.int64()), "docs": pa.array(counts[seen], pa.int64())})

    found = docs.select("text").mapInArrow(run, "counter long, docs long").groupBy("counter").agg(F.sum("docs").alias("docs")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[np.asarray(found["counter"])] = np.asarray(found["docs"])
    return counts


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def rare_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``shingle, docs, doc_id, n, frequent``: the rarest shingles of each document, as many as a linked one can't all lack.

    Linked documents share at least ``percent`` percent of either set.  Under any one
    order of all shingles they then share one of those that come before the last
    ``percent`` percent of each set.  Shingles are ordered by ``docs``, their number of
    documents as ``shingle_counts`` has it, so that few documents meet over each.  A
    shingle of one document takes its place there but is left out.

    Documents that share only frequent shingles, those of more than CELL documents,
    are linked only if these make up enough of both; ``frequent`` counts a document's.
    """
    counts = shingle_counts(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                rarest, known, frequent = [], [], []
                for s in sets:
                    docs_of = counts[_counter(s)]
                    first = np.lexsort((s, docs_of))[: len(s) - math.ceil(len(s) * percent / 100) + 1]
                    first = first[docs_of[first] > 1]
                    rarest.append(s[first].view(np.int64))
                    known.append(docs_of[first])
                    frequent.append(int((docs_of > CELL).sum()))
                row = np.repeat(np.arange(len(sets)), [len(r) for r in rarest])
                yield pa.record_batch({
                    "shingle": pa.array(np.concatenate(rarest)), "docs": pa.array(np.concatenate(known)),
                    "doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                    "n": pa.array(np.array([len(s) for s in sets])[row]), "frequent": pa.array(np.array(frequent)[row])})

    return docs.select("doc_id", "text").mapInArrow(run, "shingle long, docs long, doc_id long, n long, frequent long")


def without_idle_shingles(rare: DataFrame, percent: int) -> DataFrame:
    """``shingle, doc_id`` of ``rare`` without the frequent shingles that can't link a document with any other."""
    step = F.floor(F.log("n") / -math.log(percent / 100 - 1e-6)) if percent < 100 else F.col("n")  # linked sizes are at most one step apart
    common = rare.where(F.col("docs") > CELL).withColumn("step", step)
    least = common.groupBy("shingle", "step").agg(F.min("n").alias("least")) \
        .select("shingle", "least", F.explode(F.sequence(F.col("step") - 1, F.col("step") + 1)).alias("step")) \
        .groupBy("shingle", "step").agg(F.min("least").alias("least"))
    able = common.join(least, ["shingle", "step"]).where(percent * (F.col("n") + F.col("least")) <= (100 + percent) * F.col("frequent"))
    return rare.where(F.col("docs") <= CELL).select("shingle", "doc_id").union(able.select("shingle", "doc_id"))


def crowded_groups(rare: DataFrame, sketched: DataFrame, at_least: float) -> DataFrame:
    """``group, doc_id``: documents with a rare shingle in common whose signatures look alike.

    ``sketched`` has the documents' ``component`` so far; shingles within one
    component bring nothing new.  The documents of a frequent shingle are dealt to
    cells, and every two cells meet in a task of their own.
    """
    spark = rare.sparkSession

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in batch.column("signature").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": batch.column("n_shingles"),
                                   "component": batch.column("component"), "short": pa.array(short, pa.binary())})

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, sizes, short = np.asarray(rows["doc_id"]), np.asarray(rows["n"]), _as_bytes(rows["short"])
        component = np.asarray(rows["component"])
        place = np.stack([np.asarray(rows[c]) for c in ("shingle", "one", "two")])
        cuts = np.concatenate([[0], 1 + np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)), [len(ids)]])
        alike = np.append((short[1:] == short[:-1]).mean(axis=1) >= at_least - MARGIN, False)
        groups = {}
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 2 and (component[a:b] != component[a]).any() or b - a == 2 and alike[a] and component[a] != component[a + 1]:
                groups |= {group.tobytes(): group for group in _alike(ids[a:b], sizes[a:b], short[a:b], at_least)}
        if groups:
            yield _named(list(groups.values()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BUFFERED:
                rows = pa.Table.from_batches(held)
                key = np.stack([np.asarray(rows[c]) for c in ("shingle", "one", "two")])
                end = int(np.flatnonzero((key != key[:, -1:]).any(axis=0))[-1]) + 1  # the last cells wait for more
                yield from compare(rows.slice(0, end))
                held = rows.slice(end).to_batches()
        if sum(map(len, held)):
            yield from compare(pa.Table.from_batches(held))

    known = sketched.mapInArrow(shorten, "doc_id long, n long, component long, short binary")
    placed = rare.join(known.select("doc_id", "component"), "doc_id")
    mixed = placed.groupBy("shingle").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("shingle", "cells")
    own = F.pmod(F.xxhash64("doc_id"), "cells").cast("int")
    dealt = rare.join(mixed, "shingle").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))) \
        .select("shingle", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return (dealt.join(known, "doc_id").repartition(shuffle_partitions(spark), "shingle", "one", "two")
            .sortWithinPartitions("shingle", "one", "two", "doc_id").mapInArrow(walk, "group binary, doc_id long").distinct())


def links_in_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all linked documents of a group, each confirmed on the full sets.

    Documents are visited outward from the first; each is compared with those
    not reached yet, which finds every component without listing every pair.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(flat.max()) + 1, bool)
    left = np.arange(len(ids))
    links = []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            fits = np.flatnonzero(100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))
            if not len(fits):
                continue
            others = left[fits]
            marked[parts[at]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat(marked[np.concatenate([parts[i] for i in others])].astype(np.int64), starts)
            marked[parts[at]] = False
            linked = 100 * common >= percent * (sizes[others] + sizes[at] - common)
            links += [(int(ids[at]), int(ids[i])) for i in others[linked]]
            queue += others[linked].tolist()
            left = np.delete(left, fits[linked])
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links inside the groups that hold on the full shingle sets."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "groups": part.column("groups"),
                                       "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    def link(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        found = links_in_group(np.asarray(group["doc_id"]), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    wanted = groups.groupBy("doc_id").agg(F.collect_set("group").alias("groups"))  # TREES entries at most
    return (with_texts(docs, wanted)
            .mapInArrow(sets_of, "doc_id long, groups array<binary>, shingles binary")
            .select("doc_id", "shingles", F.explode("groups").alias("group"))
            .groupBy("group").applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` percent of their union.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, ``kept`` marks that document.  Texts that
    are null or without words link with nothing.  Exact copies count as one
    document in the search, so a text repeated very often costs no comparisons.
    Other columns are ignored, and so are rows without a ``doc_id``; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    folder = run_folder(spark, "near-duplicates")
    sketches(docs, size).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    (sketched.where("n_shingles > 0").groupBy("digest")
     .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("least")).select("digest", "least.*")
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    alike_groups(distinct.drop("digest"), percent / 100).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    is_region = F.octet_length("group") == PREFIX_BYTES
    confirmed_links(docs, groups.where(~is_region), size, percent).write.parquet(f"{folder}/links/search=1")
    found = components(spark.read.parquet(f"{folder}/links/search=1"))
    (distinct.join(found, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
     .write.parquet(f"{folder}/components"))
    regions = groups.where(is_region).join(spark.read.parquet(f"{folder}/components"), "doc_id")
    open_ = regions.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    regions.join(open_, "group", "left_semi").select("doc_id", "component").distinct().write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")  # those whose region is not one component already
    with_texts(docs, crowded.select("doc_id")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    rare_shingles(texts, size, percent).write.parquet(f"{folder}/rare")
    rare = without_idle_shingles(spark.read.parquet(f"{folder}/rare"), percent)
    more = crowded_groups(rare, distinct.drop("digest").join(crowded, "doc_id"), percent / 100)
    confirmed_links(texts, more, size, percent).write.parquet(f"{folder}/links/search=2")
    found = components(spark.read.parquet(f"{folder}/links").select("a", "b"))
    named = distinct.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"))
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=85)
