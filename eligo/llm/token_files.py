"""Token ids of a corpus in ORC files, in document order.

ORC stores integers run-length encoded in independent stripes.  Row indexes and
Bloom filters on ``doc_id`` let a reader skip stripes, and tasks read stripes in
parallel.  A byte-pair tokenizer that splits at white space gives a word the
same ids wherever it stands, so each worker encodes a word once and keeps its
ids; texts are then assembled from words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm.ordering import shuffle_partitions, with_range
from eligo.llm.word_ids import WordIds, flattened
from eligo.llm.words import find_words, slices, text_bytes
from eligo.session import run_folder

END_ID = 2                 # stands after each document
SLICE_BYTES = 4 << 20
JOINED_WORDS = 256
TOKENIZER_FILE = "word_bpe_49k.json"

_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_workers: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with a tokenizer that drops white space."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)], bool)
        self.words = WordIds(self.encode_words)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids.

        A word of letters has one id that closes a word, its last.  Such words
        are encoded many to a text and cut apart there; should the closing ids
        not match the words one to one, every word is encoded by itself.
        """
        texts = [w.decode() for w in words]
        letters = np.array([t.isalpha() for t in texts], bool)
        joined = [texts[i] for i in np.flatnonzero(letters)]
        _, ids = self._ids([" ".join(joined[i: i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(joined) or (len(ends) and ends[-1] != len(ids)):
            return self._ids(texts)
        others, more = self._ids([texts[i] for i in np.flatnonzero(~letters)])
        lengths = np.zeros(len(texts), np.int64)
        lengths[letters], lengths[~letters] = np.diff(ends, prepend=0), others
        flat, from_letters = np.empty(int(lengths.sum()), np.int32), np.repeat(letters, lengths)
        flat[from_letters], flat[~from_letters] = ids, more
        return lengths, flat

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by END_ID, and the bounds of the texts in them."""
        # special tokens are told from other text by case, all other words are not
        special = b"<|" in text_bytes(texts)[0].tobytes()
        return self.words.assemble(find_words(texts, fold_case=not special, marks=_MARKS), END_ID)


def encoder(file: str) -> TextEncoder:
    """The worker's encoder; a reused worker keeps the words of earlier tasks."""
    if file not in _workers:
        _workers[file] = TextEncoder(file)
    return _workers[file]


def write_token_files(docs: DataFrame, target: str, tokenizer_file: str) -> None:
    """Encode ``text`` (null: empty) and write ``doc_id, range, before, n_tokens, ids``
    as ORC files below ``target``, ascending by ``doc_id`` over all files.

    ``before`` counts the ids of earlier documents of the same range.  Other
    columns are ignored, and an empty table writes no rows.
    """
    count = shuffle_partitions(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, at, before = encoder(tokenizer_file), None, 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = words.encode(part.column("text"))
                ranges = np.asarray(part.column("range"))
                starts = bounds[:-1].copy()
                for value in np.unique(ranges):  # ranges are sorted, so each is one run of rows
                    run_start = int(np.searchsorted(ranges, value))
                    run_end = int(np.searchsorted(ranges, value, "right"))
                    if value != at:
                        at, before = value, 0
                    starts[run_start:run_end] += before - bounds[run_start]
                    before += int(bounds[run_end] - bounds[run_start])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()), "range": pa.array(ranges, pa.int32()),
                    "before": pa.array(starts, pa.int64()), "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                })

    (with_range(docs.select("doc_id", "text"), "doc_id", count)
     .repartitionById(count, F.col("range")).sortWithinPartitions("range", "doc_id")
     .mapInArrow(run, "doc_id long, range int, before long, n_tokens long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(target))


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the files below ``source``; ``start`` counts
    the ids of all documents before.  The driver sees one total per range."""
    rows = spark.read.schema("doc_id long, range int, before long, n_tokens long, ids array<int>").orc(source)
    totals = rows.groupBy("range").agg(F.sum("n_tokens").alias("n")).orderBy("range").collect()
    starts, total = [], 0
    for row in totals:
        starts.append((row["range"], total))
        total += row["n"]
    offsets = F.broadcast(spark.createDataFrame(starts, "range int, offset long"))
    return rows.join(offsets, "range").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the CRC-32 of their little-endian 32-bit form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = np.asarray(lists.offsets)
            raw = memoryview(np.asarray(lists.values).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
            })

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_of_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ORC files and report each document as read back from them."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, file)
    return with_checksum(read_token_files(spark, target))
