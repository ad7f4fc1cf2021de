"""Document fingerprints from spot signatures.

A spot is a common word (an article, a preposition, an auxiliary) together with
the next content words after it.  Prose has such spots all along; menus,
captions and lists have few, so the set of a text's spots stands for its prose.
Where no listed common word is near, as in other languages, code and tables,
every word starts a spot, so that all parts of a text reach its fingerprint.
Two texts are as alike as the Jaccard similarity of their spot sets.  Sets of
very different size cannot be alike, so fingerprints carry a length class and
``likeness`` stops before reading sets whose sizes rule the wanted value out.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm.ordering import shuffle_partitions, with_range
from eligo.llm.words import ALPHANUMERIC, find_words, hash_of, mix, slices

#: Common words of English, German, French and Spanish that anchor a spot.
ANCHORS = (
    "a an and are as at be but by for from had has have he in is it its not of on or she that the their there they "
    "this to was were which will with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einer es für hat im ist mit nicht oder sich sie "
    "sind und von war wie wird zu zum "
    "au aux avec ce ces dans de des du elle en est et il je la le les mais ne nous par pas pour que qui sa se ses son "
    "sont sur un une vous "
    "al como con del el ella era esta fue ha hay las lo los más no para pero por si sin su sus también una y ya"
).split()

CHAIN = 2        # content words in a spot
NEAR = 12        # a word with no common word among so many before it starts a spot itself
LENGTH_STEP = 0.8  # sets at least this alike lie in the same or in neighbouring length classes


def spot_sets(texts: pa.Array, anchors: np.ndarray, chain: int = CHAIN) -> list[np.ndarray]:
    """The sorted distinct spots of each text, as uint32.

    Common words anchor spots, and so does every word with no common word among
    the NEAR words before it in its text.  A text too short for a spot, or of common
    words only, has one for its whole word sequence; a text without letters or
    digits has none.
    """
    words = find_words(texts, ALPHANUMERIC)
    n = len(words.hashes)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    place = np.minimum(np.searchsorted(anchors, words.hashes), len(anchors) - 1)
    anchor = anchors[place] == words.hashes
    content = np.flatnonzero(~anchor)
    before = np.cumsum(~anchor)  # content words up to and with each word
    filled = np.flatnonzero(np.diff(words.first))
    places = np.arange(n)
    latest = np.maximum.accumulate(np.where(anchor, places, -1))  # common word at or before each word
    lone = (latest < words.first[:-1][row]) | (places - latest > NEAR)
    at = np.flatnonzero(anchor | lone)
    owner, following, spots = row[at], before[at], words.hashes[at]
    whole = following + chain <= len(content)
    reach = np.where(whole, following + chain - 1, 0)
    whole &= (len(content) > 0) and (row[content[reach]] == owner) if len(content) else False
    owner, following, spots = owner[whole], following[whole], spots[whole]
    for step in range(chain):
        spots = mix(spots + words.hashes[content[following + step]])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (spots >> np.uint64(32)))
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    values = keys.astype(np.uint32)
    sets = [values[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    if n:
        for i in filled[np.diff(cuts)[filled] == 0]:
            every = words.hashes[words.first[i]: words.first[i + 1]]
            order = np.arange(1, 2 * len(every), 2, dtype=np.uint64)
            sets[i] = (mix((every * order).sum(keepdims=True)) >> np.uint64(32)).astype(np.uint32)
    return sets


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; two empty sets are equal (1.0).

    Pairs whose sizes alone keep the similarity below ``at_least`` give 0.0
    without comparing members.
    """
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    merged = np.concatenate([a, b])
    merged.sort(kind="stable")
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return common / (len(merged) - common)


def fingerprint(spots: np.ndarray) -> str:
    """The set as text: base64 of its ascending little-endian 32-bit members."""
    return base64.b64encode(spots.astype("<u4").tobytes()).decode()


def length_class(size: int) -> int:
    return int(math.log(max(size, 1)) / -math.log(LENGTH_STEP))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def followed_by_next(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Range-partition rows by ``key`` so that each row's successor is in its partition.

    The first row of every range is also sent to the range before it (that of
    the first range to the last), marked ``closing``.  Only one row per range
    moves twice, and the driver sees one key per range.
    """
    spark = docs.sparkSession
    count = shuffle_partitions(spark)
    ranged = with_range(docs, key, count)
    firsts = ranged.groupBy("range").agg(F.min(key).alias(key)).orderBy("range").collect()
    previous = [(row[key], firsts[i - 1]["range"]) for i, row in enumerate(firsts)]
    heads = F.broadcast(spark.createDataFrame(previous, f"{key} {dict(docs.dtypes)[key]}, closes int"))
    sent = ranged.join(heads, key, "left").withColumn("to", F.array("range", "closes"))
    return (sent.select(key, *[c for c in docs.columns if c != key], F.posexplode("to").alias("closing", "range"))
            .where(F.col("range").isNotNull())
            .repartitionById(count, F.col("range"))
            .sortWithinPartitions("range", "closing", key))


def compare_with_edited_and_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text (``doc_id``, ``text``; null text counts as empty) and
    compare it with its edited text and with the next document's text.

    Other columns are ignored, and so are rows without a ``doc_id``; an empty
    table gives an empty result; a single document is its own successor.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, length_class int")
    anchors = np.unique(np.array([hash_of(w) for w in ANCHORS], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: id, text, spots
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                closing = part.column("closing").to_pylist()
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = list(zip(ids, texts, spot_sets(part.column("text"), anchors), closing))
                if held:
                    rows.insert(0, held)
                held = rows[-1]
                # a closing row ends its range and has its own successor elsewhere
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
                if not pairs:
                    continue
                changed = [edited(a[1], b[1]) for a, b in pairs]
                changed_spots = spot_sets(pa.array(changed, pa.large_string()), anchors)
                yield pa.record_batch({
                    "doc_id": pa.array([a[0] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                    "fingerprint": pa.array([fingerprint(a[2]) for a, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array([fingerprint(s) for s in changed_spots], pa.string()),
                    "near_edited": pa.array([likeness(a[2], s) for (a, _), s in zip(pairs, changed_spots)], pa.float64()),
                    "near_next": pa.array([likeness(a[2], b[2]) for a, b in pairs], pa.float64()),
                    "length_class": pa.array([length_class(len(a[2])) for a, _ in pairs], pa.int32()),
                })

    return followed_by_next(docs.select("doc_id", "text").where("doc_id IS NOT NULL")).mapInArrow(run, schema)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_with_edited_and_next(spark.read.parquet(f"{folder}/documents.parquet"))
