"""From raw documents to training tokens in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns token ids.  ``run`` writes every stage's
result as a table before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm import language, mixing, near_duplicates, personal_data, pieces
from eligo.session import run_folder


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with other names for its columns that are called like those a stage adds."""
    return docs.toDF(*[f"{column}_of_docs" if column in names else column for column in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language fits clearly.

    The languages are learned from the documents that name theirs; a missing
    ``lang`` is filled with the predicted one.
    """
    plain = set_aside(docs, "lang_pred", "score", "ambiguous")
    found = language.identify(plain, language.train(docs))
    clear = found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous"))
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*plain.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id count as one document and stay or go together; rows
    without an id stay.
    """
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document comes once for each time that the mix takes all its words.  What
    the mix takes beyond that, as a share of the document, is the chance of one
    more copy, so that long documents weigh as much as in the mix.  The chance is
    drawn from the ``doc_id``, which copies keep.  Rows that share an id, or have
    none, come as often as the most taken of them.
    """
    plain = set_aside(docs, "id_taken", "times", "copy")
    one_more = F.pmod(F.xxhash64("doc_id", F.lit(48)), "size") < F.col("taken") % F.col("size")
    times = (mixing.mix(docs).where("taken > 0")
             .groupBy(F.col("doc_id").alias("id_taken"))
             .agg(F.max(F.floor(F.col("taken") / F.col("size")) + one_more.cast("int")).cast("int").alias("times")).where("times > 0"))
    return (plain.join(times, F.col("doc_id").eqNullSafe(F.col("id_taken")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*plain.columns).toDF(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    work = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
