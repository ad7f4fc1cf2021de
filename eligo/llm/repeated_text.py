"""Passages that repeat across documents, found by their runs of words.

A passage is a run of more than PASSAGE_WORDS words that another document has
too, white space aside.  So every stretch of that length is looked up by its
hash.  To look up few of them, each stretch is first known by its key, the
smallest hash of the shorter runs in it: equal stretches have equal keys, and
neighbouring stretches mostly share theirs.  Only stretches whose key stands in
several documents are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eligo.llm.words import Words, find_words, hash_windows, slices
from eligo.session import run_folder

PASSAGE_WORDS = 50              # a passage counts when it has more words
STRETCH = PASSAGE_WORDS + 1     # words of the shortest passage
KEY_WORDS = 26                  # words of the runs that give a stretch its key


def whole_stretches(words: Words) -> np.ndarray:
    """The first word of each stretch that lies in one text."""
    at = np.arange(max(len(words.hashes) - STRETCH + 1, 0))
    text_end = np.repeat(words.first[1:], np.diff(words.first))[: len(at)]
    return at[at + STRETCH <= text_end]


def stretch_keys(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of KEY_WORDS neighbouring words in each stretch."""
    least, reach, runs = hash_windows(hashes, KEY_WORDS), 1, STRETCH - KEY_WORDS + 1
    while reach < runs:
        step = min(reach, runs - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def keyed_stretches(docs: DataFrame) -> DataFrame:
    """``key, doc_id, at, many``: neighbouring stretches with one key, from word ``at`` of the text on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), fold_case=False)
                at = whole_stretches(words)
                if not len(at):
                    continue
                row = np.searchsorted(words.first, at, "right") - 1
                keys = stretch_keys(words.hashes)[at]
                opens = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])]))
                yield pa.record_batch({
                    "key": pa.array(keys[opens].view(np.int64)),
                    "doc_id": pa.array(np.asarray(part.column("doc_id").cast(pa.int64()))[row[opens]]),
                    "at": pa.array((at - words.first[row])[opens].astype(np.int32)),
                    "many": pa.array(np.diff(np.append(opens, len(at))).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, at int, many int")


def hashed_stretches(docs: DataFrame) -> DataFrame:
    """``hash, doc_id, at, start, end`` for each stretch in ``near``, an array of ``at`` and ``many``;
    ``start`` and ``end`` count characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), fold_case=False)
                near = part.column("near")
                runs = near.flatten()
                row = np.repeat(np.arange(len(part)), np.asarray(near.value_lengths()))
                begin, many = words.first[row] + np.asarray(runs.field("at")), np.asarray(runs.field("many"))
                at = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
                row = np.repeat(row, many)
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                before = characters[words.bounds[row]]
                yield pa.record_batch({
                    "hash": pa.array(hash_windows(words.hashes, STRETCH)[at].view(np.int64)),
                    "doc_id": pa.array(np.asarray(part.column("doc_id").cast(pa.int64()))[row]),
                    "at": pa.array((at - words.first[row]).astype(np.int32)),
                    "start": pa.array((characters[words.starts[at]] - before).astype(np.int32)),
                    "end": pa.array((characters[words.ends[at + STRETCH - 1]] - before).astype(np.int32))})

    return docs.select("doc_id", "text", "near").mapInArrow(run, "hash long, doc_id long, at int, start int, end int")


def in_several(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` whose value of ``by`` several documents have, with the smallest of their ids as ``holder``."""
    # one row per value after partial counts, so that a frequent one is no single task's work
    shared = rows.groupBy(by).agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    return rows.join(shared.select(by, "holder"), by)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, words, first``: passages that other documents have too.

    Words in a stretch that a document with a smaller ``doc_id`` has are a later
    copy, which deduplication removes; the others are ``first``.  So a passage
    that is in part a later copy comes in several spans, and spans never overlap.
    Null and empty texts have no passages; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    near = (in_several(keyed_stretches(docs), "key").groupBy("doc_id")
            .agg(F.collect_list(F.struct("at", "many")).alias("near")))
    hashed_stretches(docs.select("doc_id", "text").join(near, "doc_id")).write.parquet(f"{folder}/stretches")
    found = in_several(spark.read.parquet(f"{folder}/stretches"), "hash").withColumn("first", F.col("doc_id") == F.col("holder"))

    alike = Window.partitionBy("doc_id", "first").orderBy("at")
    runs = (found.withColumn("run", F.col("at") - F.row_number().over(alike)).groupBy("doc_id", "first", "run")
            .agg(F.min("at").alias("from"), (F.max("at") + STRETCH).alias("to"), F.min("start").alias("start"), F.max("end").alias("end")))
    # first copies end where later ones begin
    in_text = Window.partitionBy("doc_id")
    earlier = in_text.orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    following = in_text.orderBy(F.desc("from")).rowsBetween(Window.unboundedPreceding, -1)

    def clipped(begin: str, stop: str) -> dict:
        removed_to = F.max(F.when(~F.col("first"), F.col(stop))).over(earlier)
        removed_from = F.min(F.when(~F.col("first"), F.col(begin))).over(following)
        return {begin: F.when(F.col("first"), F.greatest(begin, removed_to)).otherwise(F.col(begin)),
                stop: F.when(F.col("first"), F.least(stop, removed_from)).otherwise(F.col(stop))}

    ordered = in_text.orderBy("from", "to")
    apart = (F.col("first") != F.lag("first").over(ordered)) | (F.col("from") >= F.lag("to").over(ordered))
    return (runs.withColumns(clipped("from", "to") | clipped("start", "end")).where("from < to")
            .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "span", "first")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("from")).alias("words"))
            .select("doc_id", "start", "end", "words", "first"))


def documents_with_repeats(docs: DataFrame) -> DataFrame:
    """One row per document that shares a passage of over PASSAGE_WORDS words with another:
    ``doc_id, repeated_words, removed_words`` and ``spans``, ascending.  Spans that are not
    ``first`` are what deduplication removes."""
    span = F.struct("start", "end", "words", "first")
    return (repeated_passages(docs).groupBy("doc_id")
            .agg(F.sum("words").alias("repeated_words"), F.sum(F.when(~F.col("first"), F.col("words")).otherwise(0)).alias("removed_words"),
                 F.sort_array(F.collect_list(span)).alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a repeated passage cut out of ``text``."""
    later = F.filter("spans", lambda s: ~s["first"])
    kept = F.aggregate(
        later, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])).alias("text"),
                                 s["end"].alias("at")),
        lambda done: F.concat(done["text"], F.expr("text").substr(done["at"] + 1, F.length("text"))))
    found = documents_with_repeats(docs).select("doc_id", "spans")
    clean = docs.drop("spans")
    return (clean.join(found, "doc_id", "left").withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept))
            .select(*clean.columns))


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share long passages, with the passages' places."""
    return documents_with_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
