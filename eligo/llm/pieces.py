"""SentencePiece encoding and decoding, with each stretch of text encoded once.

Where two neighbouring bytes stand together in no piece, no piece reaches over
the place between them, whatever the text around.  Such places cut a text into
short runs whose ids do not depend on each other.  So a worker lets the model
encode each distinct run once, and very long texts are cut at such places into
chunks for several tasks; the ids are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm.word_ids import WordIds, flattened
from eligo.llm.words import Words, hash_runs, slices, text_bytes

VOCABULARY_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 16
RUNS_AT_ONCE = 2048       # runs encoded together
KEPT_RUNS = 1_000_000     # runs whose ids a worker keeps

#: Settings that end a model file: no space is put before a text, and none is taken from it.
_AS_IT_STANDS = b"\x1a\x04\x18\x00\x20\x00"
_SPACE_MARK = "▁".encode()  # what a model has for a space; in a text it counts as one

_workers: dict[str, Pieces] = {}


class Pieces:
    """A SentencePiece model that encodes texts run by run."""

    def __init__(self, file: str):
        import sentencepiece

        with open(file, "rb") as stored:
            self.model = model = sentencepiece.SentencePieceProcessor(model_proto=stored.read() + _AS_IT_STANDS)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        surface = [b"" if special[i] else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        lengths = np.array([len(s) for s in surface])
        self.flat, self.lengths = np.frombuffer(b"".join(surface), np.uint8), lengths
        self.starts = np.cumsum(lengths) - lengths
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # within a character
        for piece in surface:
            raw = np.frombuffer(piece, np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
        self.words = WordIds(self.split, KEPT_RUNS)

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """For each byte but the first, whether no piece can reach over the place before it."""
        free = ~self.joined[data[:-1], data[1:]]
        a, b, c = _SPACE_MARK
        marks = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        free[marks[marks > 0] - 1] = False
        free[marks[marks + 2 < len(free)] + 2] = False
        return free

    def split(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The model's ids of each run: their numbers, and all ids."""
        found = [flattened(self.model.encode(runs[at: at + RUNS_AT_ONCE], num_threads=1)) for at in range(0, len(runs), RUNS_AT_ONCE)]
        return np.concatenate([lengths for lengths, _ in found]), np.concatenate([ids for _, ids in found])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte texts and their bounds; each text is encoded as it stands."""
        opens = np.zeros(len(data), bool)
        opens[1:] = self.boundaries(data)
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        words = Words(data, bounds, starts, np.concatenate([starts[1:], [len(data)]]), hash_runs(data, starts),
                      np.searchsorted(starts, bounds))
        return self.words.assemble(words)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)]

    def chunks(self, data: bytes, size: int) -> list[bytes]:
        """``data`` cut at the first boundary after each ``size`` bytes."""
        places = 1 + np.flatnonzero(self.boundaries(np.frombuffer(data, np.uint8)))
        after = np.searchsorted(places, np.arange(size, len(data), size))
        cuts = [0, *np.unique(places[after[after < len(places)]]).tolist(), len(data)]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def pieces_of(file: str) -> Pieces:
    """The worker's vocabulary; a reused worker keeps the words of earlier tasks."""
    if file not in _workers:
        _workers[file] = Pieces(file)
    return _workers[file]


def encode(docs: DataFrame, file: str, chunk: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_tokens, restored, ids`` for every row of ``docs`` (``doc_id``, ``text``).

    As in SentencePiece, a space is put before the text; null and empty texts
    have no ids.  ``restored`` says that the decoded ids give the text again.
    Texts of more than ``chunk`` bytes are encoded in chunks by several tasks.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    raw = F.when(text == "", F.lit("")).otherwise(F.concat(F.lit(" "), text)).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), raw.alias("data"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(file)
        for batch in batches:
            for part in slices(batch, "data"):
                data, bounds = text_bytes(part.column("data").cast(pa.large_string()))
                ids, cuts = pieces.encode(data, bounds)
                again = pieces.decode(ids)
                ends = np.concatenate([[0], np.cumsum(pieces.lengths[ids])])[cuts]
                right = [a == x and b == y and (again[a:b] == data[x:y]).all() for a, b, x, y in
                         zip(ends[:-1].tolist(), ends[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.record_batch({name: part.column(name) for name in part.schema.names if name != "data"} | {
                    "restored": pa.array(right, pa.bool_()),
                    "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(file)
        for batch in batches:
            for key, data in zip(batch.column("text_key"), batch.column("data")):
                parts = pieces.chunks(data.as_py(), chunk)
                yield pa.record_batch({"text_key": pa.array([key.as_py()] * len(parts), pa.string()),
                                       "no": pa.array(range(len(parts)), pa.int64()), "data": pa.array(parts, pa.binary())})

    short = rows.where(F.length("data") <= chunk).mapInArrow(whole, "doc_id long, restored boolean, ids array<int>")
    giants = rows.where(F.length("data") > chunk).withColumn("text_key", F.sha2("data", 256))  # equal texts are encoded once
    chunks = (giants.select("text_key", "data").mapInArrow(cut, "text_key string, no long, data binary")
              .dropDuplicates(["text_key", "no"]))
    encoded = (chunks.mapInArrow(whole, "text_key string, no long, restored boolean, ids array<int>")
               .groupBy("text_key").agg(F.bool_and("restored").alias("restored"), F.flatten(F.transform(
                   F.sort_array(F.collect_list(F.struct("no", "ids"))), lambda x: x["ids"])).alias("ids")))
    long = giants.select("doc_id", "text_key").join(encoded, "text_key")
    both = short.select("doc_id", "restored", "ids").union(long.select("doc_id", "restored", "ids"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "restored", "ids")


def pieces_of_documents(spark: SparkSession, folder: str, file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), file)
