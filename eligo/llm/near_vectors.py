"""Near-duplicate vectors: small-world graphs over neighbourhoods, searched by what lies near.

A sample of the distinct vectors serves as pivots, and a vector's home is the shard of
the pivot most like it.  A shard first sets its crowds apart: many
vectors around one centre, so close to it that any two of them must be linked.
The rest forms a navigable small-world graph.  The graph's recall is audited with
a made neighbour of every vector, just as far off as a link may reach; the beam is
widened until the audit passes, and the few vectors that it still misses are
compared with everything.  Each shard is then searched by its own vectors and by its
guests: those of later shards that lie close enough to the border for a link across it.
So a vector meets some of the shards, not all; where vectors point everywhere
alike, their number still rises slowly with that of all shards.  Links count only if
the cosine confirms them, save those that a crowd's geometry proves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm.vector_graph import SLOTS, Graph, layer_sizes
from eligo.operators.components import components
from eligo.session import run_folder

SHARD = 1 << 13       # distinct vectors for each pivot, about
BORDER = 3            # standard deviations of a linked vector's offset across a border that guests may lie behind it
GUESTS = 1 << 16      # guests that search a shard in one task, about
SAMPLE = 256          # vectors of a shard that are tried as members of a crowd
CROWD = 32            # linked vectors that make a crowd
PIECE = 1024          # members of a crowd kept in one row
RECALL = 0.99         # share of made neighbours that an audit must find
WIDEST = 512          # beam of the last audit
SLACK = 1e-6          # radians by which angles must clear a bound to prove a link

_INDEX = ("dim int, shard int, node int, width int, missed boolean, links binary, centre binary, "
          "ids array<bigint>, copies array<bigint>, vectors binary")
_FOUND = "a long, b long, links long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def usable_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``vec_id, vector``: the numbers' bytes; null for vectors that have no direction."""
    for batch in batches:
        column = batch.column("embedding")
        lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
        values = column.flatten()
        numbers = np.asarray(pc.fill_null(values, float("nan")))
        row = np.repeat(np.arange(len(column)), lengths)
        good = np.bincount(row, numbers != 0, len(column)) > 0
        good[row[~np.isfinite(numbers)]] = False
        offsets = np.concatenate([[0], np.cumsum(lengths)]) * numbers.dtype.itemsize
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(numbers))])
        yield pa.record_batch({"vec_id": batch.column("vec_id").cast(pa.int64()),
                               "vector": pc.if_else(pa.array(good), data, None).cast(pa.binary())})


@dataclass
class Crowd:
    """Vectors so near a centre that all of them are linked, by ascending angle from it."""

    centre: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    units: np.ndarray

    def __post_init__(self):
        angles = _angle(self.units @ self.centre)
        order = np.argsort(angles, kind="stable")
        self.angles, self.ids, self.copies, self.units = angles[order], self.ids[order], self.copies[order], self.units[order]

    def meet(self, units: np.ndarray, copies: np.ndarray, at_least: float) -> tuple[np.ndarray, np.ndarray]:
        """Linked members for each of ``units``, and linked ones of these for each member, copies counted."""
        reach = _angle(np.float64(at_least))
        theirs, mine = np.zeros(len(units), np.int64), np.zeros(len(self.ids) + 1, np.int64)
        angle = _angle(units @ self.centre)
        near = np.flatnonzero(angle <= reach + self.angles[-1] + SLACK)
        sure = np.searchsorted(self.angles, reach - SLACK - angle[near], "right")  # members before it are linked by geometry
        theirs[near] = np.concatenate([[0], np.cumsum(self.copies)])[sure]
        np.add.at(mine, sure, copies[near])
        mine = mine[::-1].cumsum()[::-1][1:]
        open_ = np.flatnonzero(sure < len(self.ids))
        for at in range(0, len(open_), 512):
            some = open_[at: at + 512]
            low = int(sure[some].min())
            linked = units[near[some]] @ self.units[low:].T >= at_least
            linked &= np.arange(low, len(self.ids)) >= sure[some, None]
            theirs[near[some]] += linked @ self.copies[low:]
            mine[low:] += copies[near[some]] @ linked
        return theirs, mine


def _crowds(units: np.ndarray, at_least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``centre, members`` of the crowds that a sample of the vectors hits; the order is random."""
    half = _angle(np.float64(at_least)) / 2 - SLACK
    linked = units @ units[:SAMPLE].T >= at_least
    free = np.ones(len(units), bool)
    for at in np.argsort(-linked.sum(axis=0), kind="stable"):
        near = linked[:, at] & free
        if free[at] and near.sum() >= CROWD:
            centre = _unit(units[near].mean(axis=0)[None])[0]
            members = free & (_angle(units @ centre) <= half)
            free &= ~members
            for start in range(0, int(members.sum()), PIECE):
                yield centre, np.flatnonzero(members)[start: start + PIECE]


def _audited(units: np.ndarray, at_least: float) -> tuple[Graph, int, np.ndarray]:
    """A graph, the beam that finds the neighbours made for an audit, and which vectors it still misses."""
    graph = Graph(units)
    other = np.random.default_rng(5).normal(size=units.shape)
    other = _unit(other - (other * units).sum(axis=1, keepdims=True) * units) if units.shape[1] > 1 else 0 * units
    made = at_least * units + np.sqrt(1 - at_least ** 2) * other
    width = 16
    while True:
        found = (graph.search(made, width)[0] == np.arange(len(units))[:, None]).any(axis=1)
        if found.mean() >= RECALL or width >= WIDEST:
            return graph, width, ~found
        width *= 2


def index_shard(at_least: float, kind: str):
    """The function that turns a shard's distinct vectors into rows of its index."""

    def index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")  # a digest, so the order is random and always the same
        raw = shard["vector"].to_pylist()
        units = _unit(np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1))
        ids, copies = np.asarray(shard["vec_id"]), np.asarray(shard["copies"])
        sets = [(-1, False, None, centre.tobytes(), members) for centre, members in _crowds(units, at_least)]
        left = np.ones(len(units), bool)
        for *_, members in sets:
            left[members] = False
        left, width = np.flatnonzero(left), 0
        if len(left):
            graph, width, missed = _audited(units[left], at_least)
            layers = [part.astype("<i4").tobytes() for part in graph.links]
            step = 4 * SLOTS
            sets += [(node, bool(missed[node]), b"".join(part[node * step: (node + 1) * step] for part in layers), None, [at])
                     for node, at in enumerate(left)]
        rows = [{"dim": shard["dim"][0].as_py(), "shard": shard["shard"][0].as_py(), "node": node, "width": width, "missed": lost,
                 "links": links, "centre": centre, "ids": ids[members], "copies": copies[members],
                 "vectors": b"".join(raw[m] for m in members)} for node, lost, links, centre, members in sets]
        return pa.Table.from_pylist(rows, pa.schema([
            ("dim", pa.int32()), ("shard", pa.int32()), ("node", pa.int32()), ("width", pa.int32()), ("missed", pa.bool_()),
            ("links", pa.binary()), ("centre", pa.binary()), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    return index


class Shard:
    """A shard read back from its index rows."""

    def __init__(self, rows: pa.Table, kind: str):
        rows = rows.sort_by("node")
        crowds = int(pc.sum(pc.less(rows["node"], 0)).as_py() or 0)
        self.crowds = [Crowd(np.frombuffer(r["centre"]), np.array(r["ids"]), np.array(r["copies"]),
                             _unit(np.frombuffer(r["vectors"], kind).reshape(len(r["ids"]), -1))) for r in rows.slice(0, crowds).to_pylist()]
        singles = rows.slice(crowds)
        self.ids = np.array(pc.list_flatten(singles["ids"]))
        self.copies = np.array(pc.list_flatten(singles["copies"]))
        self.graph = None
        if len(singles):
            self.units = _unit(np.frombuffer(b"".join(singles["vectors"].to_pylist()), kind).reshape(len(singles), -1))
            links, step = singles["links"].to_pylist(), 4 * SLOTS
            self.graph = Graph(self.units, [np.frombuffer(b"".join(x[at * step: (at + 1) * step] for x in links[:size]), "<i4").reshape(size, SLOTS)
                                            for at, size in enumerate(layer_sizes(len(singles)))])
            self.width = singles["width"][0].as_py()
            self.missed = np.flatnonzero(singles["missed"])

    def within(self, queries: np.ndarray, at_least: float) -> tuple[np.ndarray, np.ndarray]:
        """``query, node`` of all links that a beam search finds, and of those with vectors that
        the audit missed.  A beam full of links is widened."""
        todo, width = np.arange(len(queries)), min(self.width, len(self.ids))
        query, place = np.nonzero(queries @ self.units[self.missed].T >= at_least - 1e-4)
        found = [np.stack([query, self.missed[place]])]
        while len(todo):
            nodes, likeness = self.graph.search(queries[todo], width)
            done = (likeness[:, -1] < at_least - 1e-4) | (width == len(self.ids))
            query, place = np.nonzero((likeness >= at_least - 1e-4) & done[:, None])
            found.append(np.stack([todo[query], nodes[query, place]]))
            todo, width = todo[~done], min(4 * width, len(self.ids))
        query, node = np.concatenate(found, axis=1)
        linked = np.einsum("ij,ij->i", queries[query], self.units[node]) >= at_least
        return query[linked], node[linked]


@dataclass
class Guests:
    """Vectors of later shards that search a shard."""

    ids: np.ndarray
    copies: np.ndarray
    units: np.ndarray


def _none(ids: np.ndarray) -> np.ndarray:
    return np.full(len(ids), -1)


def _meet(crowd: Crowd, others: Crowd | Guests | Shard, at_least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    theirs, mine = crowd.meet(others.units, others.copies, at_least)
    ids = others.ids
    yield ids[theirs > 0], _none(ids[theirs > 0]), theirs[theirs > 0]
    yield crowd.ids[mine > 0], _none(crowd.ids[mine > 0]), mine[mine > 0]
    yield ids[theirs > 0], np.full((theirs > 0).sum(), crowd.ids[0]), 0 * ids[theirs > 0]


def _met(shard: Shard, query: np.ndarray, node: np.ndarray, others: Guests | Shard) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    yield others.ids[query], _none(query), shard.copies[node]
    yield shard.ids[node], _none(node), others.copies[query]
    yield others.ids[query], shard.ids[node], 0 * node


def links_inside(shard: Shard, at_least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``a, b, links`` between a shard's own vectors: how many vectors ``a`` is
    linked with, copies counted, or (``links`` 0) two linked vectors."""
    if shard.graph:
        query, node = shard.within(shard.units, at_least)
        pairs = np.unique(np.stack([np.maximum(query, node), np.minimum(query, node)]), axis=1)
        yield from _met(shard, *pairs[:, pairs[0] != pairs[1]], shard)
    for i, crowd in enumerate(shard.crowds):
        others = crowd.copies.sum() - crowd.copies
        yield crowd.ids[others > 0], _none(crowd.ids[others > 0]), others[others > 0]
        yield crowd.ids, np.full(len(crowd.ids), crowd.ids[0]), 0 * crowd.ids
        for other in [*shard.crowds[i + 1:], *([shard] if shard.graph else [])]:
            yield from _meet(crowd, other, at_least)


def links_with(shard: Shard, guests: Guests, at_least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same between a shard's vectors and its guests."""
    if shard.graph:
        query, node = np.unique(np.stack(shard.within(guests.units, at_least)), axis=1)
        yield from _met(shard, query, node, guests)
    for crowd in shard.crowds:
        yield from _meet(crowd, guests, at_least)


def placed(distinct: DataFrame, pivots: dict[int, np.ndarray], kind: str, at_least: float) -> DataFrame:
    """``distinct`` with ``dim, shard, guest``: each vector once in its home, and once
    as a guest in every earlier shard whose border is near.

    ``pivots`` has the unit vectors for each ``dim``.  The border of two shards is the plane
    halfway between their pivots.  Two linked vectors lie at most ``reach`` apart, and across a
    given border usually far less: ``reach`` spreads over all dimensions."""
    reach = np.sqrt(2 - 2 * at_least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(pc.binary_length(batch.column("vector")))
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                units = _unit(np.frombuffer(b"".join(part.column("vector").to_pylist()), kind).reshape(len(part), -1))
                centres = pivots.get(dim, units[:0])
                row, shard, guest = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part), bool)
                if len(centres) > 1:
                    likeness = units @ centres.T
                    shard = likeness.argmax(axis=1)
                    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
                    behind = likeness[row, shard][:, None] - likeness
                    near = behind <= min(1, BORDER / np.sqrt(units.shape[1])) * reach * apart[shard] + SLACK
                    other, place_ = np.nonzero(near & (np.arange(len(centres)) < shard[:, None]))
                    row, shard, guest = np.concatenate([row, other]), np.concatenate([shard, place_]), np.repeat([False, True], [len(row), len(other)])
                taken = part.take(pa.array(row))
                yield pa.record_batch({**{c: taken.column(c) for c in ("key", "vec_id", "copies", "vector")}, "dim": pa.array(np.full(len(row), dim), pa.int32()),
                                       "shard": pa.array(shard, pa.int32()), "guest": pa.array(guest)})

    return distinct.select("key", "vec_id", "copies", "vector").mapInArrow(
        place, "key string, vec_id long, copies long, vector binary, dim int, shard int, guest boolean")


def near_vectors(vectors: DataFrame, at_least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors are linked when the cosine of their angle, in double precision, is
    ``at_least`` or more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept``
    marks the vector of that id.  Null, empty and zero vectors, and those with a
    null or non-finite number, link with nothing, nor do vectors of different
    lengths.  Equal vectors are searched once.  Rows that share an id count as one
    vector with the links of all; rows without an id are left out.  Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-vectors")
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "<f4" if single else "<f8"
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>"))
    rows.mapInArrow(usable_vectors, "vec_id long, vector binary").withColumn("key", F.md5("vector")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    (rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    pivots: dict[int, list] = {}  # one vector in SHARD, by chance
    for row in distinct.where(F.pmod(F.xxhash64("key"), F.lit(SHARD)) == 0).orderBy("key").select("vector").collect():
        pivots.setdefault(len(row.vector), []).append(np.frombuffer(row.vector, kind))
    placed(distinct, {dim: _unit(np.stack(found)) for dim, found in pivots.items()}, kind, at_least).write.partitionBy("guest").parquet(f"{folder}/placed")
    dealt = spark.read.schema("key string, vec_id long, copies long, vector binary, dim int, shard int, guest boolean").parquet(f"{folder}/placed")
    dealt.where(~F.col("guest")).drop("guest").groupBy("dim", "shard").applyInArrow(index_shard(at_least, kind), _INDEX).write.parquet(f"{folder}/index")

    def link(index: pa.Table, guests: pa.Table) -> pa.Table:
        shard, parts = Shard(index, kind), []
        if index["part"][0].as_py() == 0:
            parts += links_inside(shard, at_least)
        if len(guests):
            units = _unit(np.frombuffer(b"".join(guests["vector"].to_pylist()), kind).reshape(len(guests), -1))
            parts += links_with(shard, Guests(np.asarray(guests["vec_id"]), np.asarray(guests["copies"]), units), at_least)
        columns = [np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in range(3)]
        return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(("a", "b", "links"), columns)})

    guests = dealt.where("guest").drop("guest")
    tasks = guests.groupBy("dim", "shard").agg(F.ceil(F.count("*") / GUESTS).cast("int").alias("parts"))
    place = ["dim", "shard", "part"]
    searched = spark.read.parquet(f"{folder}/index").join(F.broadcast(tasks), ["dim", "shard"], "left") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    guests = guests.join(F.broadcast(tasks), ["dim", "shard"]).withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).drop("parts", "key")
    searched.groupBy(*place).cogroup(guests.groupBy(*place)).applyInArrow(link, _FOUND).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = found.where("links > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("links = 0 AND a != b").select("a", "b")).withColumnRenamed("node", "vec_id")
    named = distinct.select("key", "copies", "vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
