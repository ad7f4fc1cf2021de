"""Mix sources of text to target weights, in DataFrame functions only.

Each source's words form one stream, packed into blocks of fixed length.  A
source that should give more words than it has is read again from the start;
what is left over comes from a pseudorandom selection of its blocks.  Every
block drawn is a slot of the mix.  Each output shard draws how many slots every
source gives it: a multinomial draw, on condition that the shards together meet
the sources' targets.  The mix is written shard by shard, and what it takes from
each document is counted from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eligo.session import run_folder

BLOCK_WORDS = 256
SHARD_WORDS = 1 << 20
MOST_PASSES = 3                    # a source gives at most so many times its own size
WEIGHTS = (5, 2, 1)                # of the sources in code point order, repeated
STREAM_ROWS = 4_000                # documents per section of a stream
_STRIDES = (1_000_003, 1_299_709, 1_618_033, 1_999_993)  # primes


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of each text, 0 for null."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size.cast("long").alias("size"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: one row per source; targets sum to all sizes.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at MOST_PASSES times its source's size; the rest is shared by weight
    among the others.  With sources ordered by how soon they reach that limit,
    the share per weight follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
               .withColumn("limit", MOST_PASSES * F.col("source_size") / F.col("weight")))
    soonest = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(MOST_PASSES * F.col("source_size")).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    level = F.max("share").over(everything)  # it rises while sources reach their limit, then falls
    return (sources.withColumn("share", share).withColumn("level", level)
            .select("source", "source_size", F.least(
                (MOST_PASSES * F.col("source_size")).cast("double"), F.col("level") * F.col("weight")).alias("target")))


def packed(sized: DataFrame) -> DataFrame:
    """Place each document in its source's stream: ``start`` counts the words before it.

    A stream is cut into sections by a hash of the id; positions are counted
    within sections and shifted by the sections before, so that no task orders
    a whole source.
    """
    sections = F.lit(int(sized.count() // STREAM_ROWS) + 1)
    cut = sized.where("size > 0").withColumn("section", F.pmod(F.xxhash64("doc_id"), sections))
    inside = Window.partitionBy("source", "section").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("source", "section").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(F.col("source").alias("of"), F.col("section").alias("at"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("shift"))
    return (cut.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(shifts, F.col("source").eqNullSafe(F.col("of")) & (F.col("section") == F.col("at")))
            .select("doc_id", "source", "size", (F.col("start") + F.col("shift")).alias("start")))


def slots(targets: DataFrame, block: int = BLOCK_WORDS, shard: int = SHARD_WORDS) -> DataFrame:
    """The mix: ``source, pass, index, words, shard`` for each block drawn.

    In each pass a source's blocks are drawn in the order of a pseudorandom
    permutation of their indexes until the source has given its target; the
    last block drawn gives only the words still wanted.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block).cast("long")
    stride = F.lit(_STRIDES[-1])
    for prime in reversed(_STRIDES[:-1]):
        stride = F.when(F.col("blocks") % prime != 0, prime).otherwise(stride)
    shards = F.greatest(F.ceil(F.sum("wanted").over(Window.partitionBy()) / shard), F.lit(1)).cast("long")
    passes = F.explode(F.sequence(F.lit(0), F.least(F.ceil(F.col("wanted") / size), F.lit(MOST_PASSES)).cast("int") - 1))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("blocks") - 1) / 4096)))
    indexes = F.explode(F.sequence(4096 * F.col("part"), F.least(4096 * F.col("part") + 4095, F.col("blocks") - 1)))

    def place(index: Column) -> Column:
        """Where a block comes in its pass's order; the stride has no common factor with the blocks."""
        return F.pmod(index * F.col("stride") + F.pmod(F.xxhash64("source", "pass"), F.col("blocks")), F.col("blocks"))

    short = F.col("blocks") * block - size  # words that the last block lacks
    begins = F.col("place") * block - F.when(F.col("place") > F.col("last"), short).otherwise(0)
    holds = block - F.when(F.col("index") == F.col("blocks") - 1, short).otherwise(0)
    return (targets.where("source_size > 0").withColumns({"wanted": wanted, "blocks": blocks})
            .withColumns({"stride": stride, "shards": shards}).where("wanted > 0")
            .withColumn("pass", passes)
            .withColumn("left", F.col("wanted") - F.col("pass") * size)
            .withColumn("last", place(F.col("blocks") - 1))
            .withColumn("part", parts).repartition("source", "pass", "part").withColumn("index", indexes)
            .withColumn("place", place(F.col("index")))
            .withColumn("words", F.least(holds, F.col("left") - begins)).where("words > 0")
            .select("source", "pass", "index", "words",
                    F.pmod(F.xxhash64("source", "pass", "index", F.lit(5)), "shards").alias("shard")))


def draw_mix(targets: DataFrame, path: str, block: int = BLOCK_WORDS, shard: int = SHARD_WORDS) -> DataFrame:
    """Write the mix to ``path`` and return it: ``shard, slot, source, pass, index, words``.

    ``slot`` is the place of a block in its shard, where the sources are shuffled."""
    dealt = slots(targets, block, shard)
    order = Window.partitionBy("shard").orderBy(F.xxhash64("source", "pass", "index", F.lit(11)), "source", "pass", "index")
    dealt.withColumn("slot", F.row_number().over(order)).select("shard", "slot", "source", "pass", "index", "words").write.parquet(path)
    return dealt.sparkSession.read.parquet(path)


def shard_counts(mixed: DataFrame) -> DataFrame:
    """``shard, source, blocks, words``: what every shard of a mix drew from each source."""
    return mixed.groupBy("shard", "source").agg(F.count(F.lit(1)).alias("blocks"), F.sum("words").alias("words"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a source
    of its own, and texts without words are taken 0 times.  ``taken`` counts
    the words that the mix reads from the row's text, repeats included; rows that
    share a ``doc_id``, or have none, are read and counted each for itself.  Equal
    input gives an equal mix.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix")
    word_counts(docs).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    source_targets(sized, weights).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    drawn = (draw_mix(targets, f"{folder}/mix", block).groupBy("source", "index")
             .agg(F.collect_list("words").alias("draws")))  # one entry for each pass
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = (packed(sized).withColumn("index", F.explode(F.sequence(first, last)))
              .withColumns({"from": F.greatest(F.col("start") - F.col("index") * block, F.lit(0)),
                            "to": F.least(F.col("start") + F.col("size") - F.col("index") * block, F.lit(block))}))
    used = F.aggregate("draws", F.lit(0).cast("long"),
                       lambda total, words: total + F.greatest(F.least(words, F.col("to")) - F.col("from"), F.lit(0)))
    # both sides of this join grow with the input, so neither may be broadcast; a place in a stream belongs to one row
    taken = (pieces.alias("p").hint("merge").join(drawn.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source"))
                                    & (F.col("p.index") == F.col("d.index")), "left")
             .select("doc_id", "p.source", "size", "start", F.coalesce(used, F.lit(0)).alias("used"))
             .groupBy("doc_id", "source", "size", "start").agg(F.sum("used").alias("taken")).drop("start"))
    wordless = sized.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return (taken.unionByName(wordless).alias("s")
            .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")), "left")
            .select("doc_id", "s.source", "size", "source_size", "target", "taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources at their target weights takes."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
