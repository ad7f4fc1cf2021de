"""Text quality by weak supervision, in DataFrame functions only.

Simple rules vote good, vote bad or abstain on each text.  How far each rule
can be trusted is estimated without labels: expectation-maximisation over the
counts of vote patterns finds the accuracies that best explain how the rules
agree.  A text is kept when the votes, weighted so, make good quality likelier
than bad.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.session import run_folder

WINDOW = 8            # words of a window that counts as repeated when found again
FALSE_ALARMS = 0.002  # assumed share of texts without its fault that a rule votes bad
HITS = 0.9            # assumed share of texts with its fault that it votes bad
SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times inside an expression."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs at least twice in ``windows``."""

    def of_sorted(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]).eqNullSafe(True)
                         | (F.get(s, i + 1)["h"] == x["h"]).eqNullSafe(True))
        return bind(F.sort_array(F.transform(again, lambda x: x["i"])), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(bind(ordered, of_sorted))


def _joined(a: Column, step: int) -> Column:
    """Hashes of windows twice as wide: each element with the one ``step`` places on."""
    return F.when(F.size(a) > step, F.zip_with(
        F.slice(a, F.lit(1), F.size(a) - step), F.slice(a, F.lit(step + 1), F.size(a) - step),
        lambda x, y: F.xxhash64(x, y))).otherwise(F.array().cast("array<bigint>"))


def text_features(docs: DataFrame) -> DataFrame:
    """Counts over whole texts (``doc_id``, ``text``; null text counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(F.col("words"), lambda w: F.xxhash64(w))
    eight = bind(bind(bind(hashes, lambda a: _joined(a, 1)), lambda a: _joined(a, 2)), lambda a: _joined(a, 4))
    return (docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    bind(eight, _covered).alias("n_repeat_words"),
                    F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
                    F.regexp_count("text", F.lit(r"[.?!](?=[\x20\x09-\x0D]|$)")).cast("long").alias("n_sentence_ends")))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """1 (good), -1 (bad) or 0 (abstains) of each rule, from the columns of ``text_features``."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols": _vote(share("n_symbols", "n_words") <= 0.01, share("n_symbols", "n_words") > 0.1),
        "repeated_lines": _vote(F.col("n_dup_lines") == 0, (F.col("n_dup_lines") > 2) & (share("n_dup_lines", "n_lines") > 0.3)),
        "repeated_words": _vote(F.col("n_repeat_words") == 0, share("n_repeat_words", "n_words") > 0.25),
        "word_length": _vote(share("word_chars", "n_words").between(3.5, 9), ~share("word_chars", "n_words").between(2.5, 14)),
        "capitals": _vote(share("n_capitals", "word_chars") <= 0.06, share("n_capitals", "word_chars") > 0.25),
        "sentences": _vote(share("n_sentence_ends", "n_words").between(0.02, 0.25), share("n_sentence_ends", "n_words") < 0.004),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    A text is good or has the fault that one of the rules looks for.  The
    rule's votes find its fault with some accuracy; on all other texts they are
    false alarms.  Abstaining says nothing.  Returns the share of good texts
    and, for each rule and vote, the share of its fault times how much likelier
    the vote is on texts with the fault.  Assumptions weigh in proportion to
    the number of texts, so that small and large tables are judged alike.
    """
    total = max(sum(count for _, count in patterns), 1)
    rules = len(patterns[0][0]) if patterns else 0
    alarms, hits, faulty = [FALSE_ALARMS] * rules, [HITS] * rules, [0.02] * rules

    def ratios() -> list[dict[int, float]]:
        return [{-1: f * h / a, 0: f, 1: f * (1 - h) / (1 - a)} for f, h, a in zip(faulty, hits, alarms)]

    for _ in range(rounds):
        added, good = ratios(), 1 - sum(faulty)
        shares = []  # of each pattern's texts, how many have each fault
        for pattern, _ in patterns:
            odds = [a[vote] for a, vote in zip(added, pattern)]
            shares.append([x / (good + sum(odds)) for x in odds])
        for rule in range(rules):
            votes_cast = [(share[rule], count, p[rule]) for share, (p, count) in zip(shares, patterns) if p[rule]]
            of_fault, of_others = sum(s * c for s, c, _ in votes_cast), sum((1 - s) * c for s, c, _ in votes_cast)
            hits[rule] = (sum(s * c for s, c, v in votes_cast if v < 0) + 0.1 * total * HITS) / (of_fault + 0.1 * total)
            alarms[rule] = (sum((1 - s) * c for s, c, v in votes_cast if v < 0) + total * FALSE_ALARMS) / (of_others + total)
            faulty[rule] = (sum(share[rule] * count for share, (_, count) in zip(shares, patterns)) + 1e-4 * total) / (total * 1.01)
    return 1 - sum(faulty), ratios()


def judge(features: DataFrame) -> DataFrame:
    """Add ``quality`` (probability of good quality), ``base_failed`` and ``kept`` to ``text_features``.

    Texts that fail the base rules are out whatever the votes, and the votes'
    accuracies are estimated on the others.  The driver sees one count per vote pattern, 3 to the number of rules at most.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = votes()
    voted = features.withColumns({f"vote_{name}": vote for name, vote in rules.items()})
    names = [f"vote_{name}" for name in rules]
    counted = [(tuple(row[:-1]), row[-1]) for row in voted.where(~failed).groupBy(*names).count().collect()]
    good, added = fit_votes(sorted(counted))
    faults = F.lit(0.0)
    for name, by_vote in zip(names, added):
        faults += F.when(F.col(name) == 1, by_vote[1]).when(F.col(name) == -1, by_vote[-1]).otherwise(by_vote[0])
    return (voted.withColumn("quality", good / (good + faults)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Features and verdict of every text; an empty table gives an empty result, other columns are ignored."""
    path = run_folder(docs.sparkSession, "text-features")
    text_features(docs).write.parquet(path)
    return judge(docs.sparkSession.read.parquet(path))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality features, probability and verdict of all documents."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
