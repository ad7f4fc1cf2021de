"""Personal data in text: known forms, and identifiers learned from their context.

E-mail addresses, IP addresses, card and phone numbers have forms that rules
find.  These finds are seeds, and so are long random-looking strings, which are
keys and access tokens.  The words before seeds become patterns, and each
pattern is scored by how much of what it introduces is personal.  Identifiers
without a known form take their score from their patterns, and the patterns
from them, for a few rounds.  Patterns of high confidence then mark further
identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eligo.session import run_folder

KINDS = ("email", "ip", "card", "phone", "learned")
ROUNDS = 3
DOUBT = 4.0           # a pattern's score counts so many impersonal finds besides its own
CONFIDENT = 0.6       # least score of a pattern that marks identifiers
SECRET = "^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{32,}$"  # keys and access tokens; seeds, though no known form

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"(?<![^\s=:\"'(])(?=[A-Za-z_./+-]*[0-9@])[A-Za-z0-9_@./+-]{5,}(?![^\s\"'),.;:!?])")
_BEFORE = re.compile(r"(\S+)\s+(\S+)[\s\"'(]*\Z|(\S+)[\s\"'(]*\Z")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind, then start: leftmost matches of each form that pass its test."""
    digits = lambda found: re.sub("[^0-9]", "", found[0])
    return [*(("email", a, b) for a, b in _emails(text)),
            *(("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
            *(("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)),
            *(("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15)]


def _context(text: str, start: int) -> str | None:
    """The two words before a place, or the one there is, in small letters."""
    found = _BEFORE.search(text, max(0, start - 60), start)
    return None if found is None else " ".join(w for w in found.groups() if w).lower()


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, base, finds`` for every row: ``base`` the known forms, ``finds`` them and
    other identifiers, each with its context and whether it has a known form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()
            bases, finds = [], []
            for i, worth in enumerate(likely):
                text = texts[i].as_py() if worth else ""
                base = known_forms(text) if worth else []
                taken = sorted((a, b) for _, a, b in base)
                others = [m.span() for m in _IDENTIFIER.finditer(text)] if worth else []
                found = [(_context(text, a), text[a:b], True, a, b) for a, b in taken]
                found += [(_context(text, a), text[a:b], False, a, b) for a, b in others
                          if not any(x < b and a < y for x, y in taken)]
                bases.append([{"kind": k, "start": a, "end": b} for k, a, b in base])
                finds.append([dict(zip(("context", "value", "known", "start", "end"), f)) for f in found if f[0]])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "base": pa.array(bases, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))),
                "finds": pa.array(finds, pa.list_(pa.struct({
                    "context": pa.string(), "value": pa.string(), "known": pa.bool_(), "start": pa.int32(), "end": pa.int32()})))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, base array<struct<kind:string,start:int,end:int>>, "
             "finds array<struct<context:string,value:string,known:boolean,start:int,end:int>>")


def score_patterns(found: DataFrame) -> DataFrame:
    """``context, score`` of each pattern, from the graph of patterns and the values they introduce.

    A known form or a secret scores 1.  Any other value scores the mean of its patterns,
    and a pattern the mean of its values, with DOUBT impersonal ones added.
    """
    links = (found.select(F.explode("finds").alias("f")).groupBy("f.context", "f.value")
             .agg(F.max((F.col("f.known") | F.col("f.value").rlike(SECRET)).cast("double")).alias("known")))
    values = links.withColumn("score", F.col("known"))
    for step in range(ROUNDS):
        patterns = values.groupBy("context").agg((F.sum("score") / (F.count("*") + DOUBT)).alias("trust"))
        if step < ROUNDS - 1:
            means = links.where("known = 0").join(patterns, "context").groupBy("value").agg(F.avg("trust").alias("mean"))
            values = links.join(means, "value", "left").withColumn(
                "score", F.when(F.col("known") == 1, 1.0).otherwise(F.coalesce("mean", F.lit(0.0))))
    return patterns.select("context", F.col("trust").alias("score"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``; null text counts as empty).

    ``spans`` holds ``kind, start, end`` in characters, ordered by kind as in
    KINDS, then start.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "personal-data")
    find(docs).write.parquet(path)
    found = spark.read.parquet(path)
    trusted = score_patterns(found).where(F.col("score") >= CONFIDENT).select("context")
    learned = (found.select("doc_id", F.explode(F.filter("finds", lambda f: ~f["known"])).alias("f"))
               .select("doc_id", F.col("f.context").alias("context"), "f.start", "f.end").join(trusted, "context")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(F.lit("learned").alias("kind"), "start", "end"))).alias("more")))
    return found.join(learned, "doc_id", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind in angle brackets.

    Known forms are found in the row's own text, and learned ones are looked up by
    that text, so rows without a ``doc_id`` or with a repeated one are masked like
    any other.  Null texts stay null; an empty table gives an empty one."""
    columns = docs.columns
    plain = docs.withColumnRenamed("spans", "_spans") if "spans" in columns else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at)
            learned = batch.column("spans").to_pylist()
            likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()
            if any(likely):
                changed = texts.to_pylist()
                for i in np.flatnonzero(likely).tolist():
                    known = [{"kind": k, "start": a, "end": b} for k, a, b in known_forms(changed[i])]
                    changed[i] = mask(changed[i], known + (learned[i] or []))
                batch = batch.set_column(at, batch.schema.field(at), pa.array(changed, texts.type))
            yield batch.select([n for n in batch.schema.names if n != "spans"])

    same_text = F.xxhash64("text")
    learned = (personal_data(docs.select(same_text.alias("doc_id"), "text"))
               .select(F.col("doc_id").alias("_same_text"), F.filter("spans", lambda s: s["kind"] == "learned").alias("spans"))
               .where(F.size("spans") > 0).dropDuplicates(["_same_text"]))
    schema = StructType(plain.schema.fields)
    out = plain.join(learned, same_text == F.col("_same_text"), "left").select(*plain.columns, "spans").mapInArrow(run, schema)
    return out.toDF(*columns)


def mask(text: str, spans: list[dict]) -> str:
    """Replace the spans; where several overlap, the first to start covers them."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done: span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, places, and a checksum of the known forms' places."""
    spans = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS[:4]),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("learned"))
