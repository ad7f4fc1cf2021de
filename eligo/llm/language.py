"""Language identification with error-correcting output codes.

Each language gets a codeword of plus and minus ones.  For each bit a binary
classifier over byte trigrams tells the languages with a plus from those with
a minus.  A text goes to the codeword with the least loss over all bits, so a
few wrong bits do not change the answer; a close second marks it ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eligo.llm.words import slices, text_bytes

BUCKETS = 1 << 13       # hashed trigrams; one more bucket stands for none
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.5   # least score of a clear answer
UNITS = 1 << 20         # a document's trigram shares are summed in whole units, so that no order of adding matters

_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at each byte, and the texts' byte bounds.

    Case and everything but letters is ignored.  Trigrams without letters and
    those that would reach past their text fall into the bucket for none.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    found = np.full(n, BUCKETS, np.int32)
    if n > 2:
        x = _FOLDED[data]
        packed = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
        found[:-2] = np.where(packed == 0x202020, BUCKETS, (packed * np.uint32(0x9E3779B1)) >> np.uint32(19))
        ends = bounds[1:][np.diff(bounds) > 0]
        found[ends - 1] = BUCKETS
        found[np.maximum(ends - 2, 0)] = BUCKETS
    return found, bounds


def codewords(languages: int) -> np.ndarray:
    """One row of plus and minus ones per language, rows far apart from each other."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:  # every way to split the languages in two
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(columns, float).T
    rng = np.random.default_rng(languages)
    bits = 4 * int(np.ceil(np.log2(languages))) + 3

    def distance(code: np.ndarray) -> float:
        agreement = code @ code.T
        np.fill_diagonal(agreement, -bits)
        return -agreement.max()

    drawn = (np.where(rng.permuted(np.tile(np.arange(languages), (bits, 1)), axis=1) < languages // 2, 1.0, -1.0).T
             for _ in range(60))
    return max(drawn, key=distance)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray       # languages x bits
    weights: np.ndarray    # buckets + 1 x bits; a text's margin for a bit is its trigrams' mean

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text."""
        found, bounds = trigrams(texts)
        lengths = np.diff(bounds)
        filled = np.flatnonzero(lengths)
        margins = np.zeros((len(texts), self.code.shape[1]), np.float32)
        if len(filled):
            used = np.add.reduceat((found < BUCKETS).astype(np.float32), bounds[:-1][filled])
            sums = np.add.reduceat(self.weights[found], bounds[:-1][filled], axis=0)
            margins[filled] = sums / np.maximum(used, 1)[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likely /= likely.sum(axis=1, keepdims=True)
        letters = has_letters(texts)
        best = loss.argmin(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letters)]
        return names, np.where(letters, likely.max(axis=1), 0.0)


def has_letters(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def train(docs: DataFrame) -> Model | None:
    """Learn from all rows of ``docs`` with a ``lang`` (``text``, ``lang``); None without such rows.

    Every document adds its trigram shares to its language's profile.  Tasks sum
    up their own documents and Spark adds these sums, so the driver gets one
    profile per language, however many tasks there are.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = trigrams(part.column("text"))
                share = np.repeat(1 / np.maximum(np.diff(bounds), 1), np.diff(bounds))
                names = np.array(part.column("lang").to_pylist(), object)
                owner = np.repeat(np.arange(len(names)), np.diff(bounds))
                for name in set(names.tolist()):
                    mine = (names == name)[owner]
                    counts = np.bincount(found[mine], share[mine], BUCKETS + 1)[:BUCKETS]
                    sums[name] = sums.get(name, 0) + counts
        for name, counts in sums.items():
            units = np.rint(counts * UNITS).astype(np.int64)
            used = np.flatnonzero(units)
            # a language without a single trigram still counts as learned
            used = used if len(used) else np.zeros(1, np.int64)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()),
                                   "units": pa.array(units[used], pa.int64())})

    summed = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInArrow(shares, "lang string, bucket int, units long")
              .groupBy("lang", "bucket").agg(F.sum("units").alias("units"))
              .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("units").alias("units")))
    profiles: dict[str, np.ndarray] = {}
    for lang, buckets, units in summed.collect():
        profiles[lang] = np.zeros(BUCKETS)
        profiles[lang][buckets] = np.array(units) / UNITS
    if not profiles:
        return None
    languages = sorted(profiles)
    seen = np.array([profiles[name] / max(profiles[name].sum(), 1e-12) for name in languages]) + 0.02 / BUCKETS
    seen /= seen.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    for bit, signs in enumerate(code.T):
        ratio = np.log(seen[signs > 0].mean(axis=0) / seen[signs < 0].mean(axis=0))
        # each bit's margins are scaled to 3 on the texts it was learned from
        weights[:BUCKETS, bit] = 3 * ratio / max(np.abs(seen @ ratio).mean(), 1e-9)
    return Model(languages, code, weights)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts that are null or without letters are ``und`` with score 0 and not
    ambiguous; so are all texts when nothing was learned.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "ambiguous")]
    source = docs.select([f.name for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores = (model.predict(part.column("text")) if model
                                 else ([UNKNOWN] * len(part), np.zeros(len(part))))
                unclear = [n != UNKNOWN and s < AMBIGUOUS_BELOW for n, s in zip(names, scores.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())],
                    [*part.schema.names, "lang_pred", "score", "ambiguous"])

    schema = (StructType(list(fields)).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean"))
    return source.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, chosen by their id, that training leaves out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled three quarters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
