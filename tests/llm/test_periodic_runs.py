"""Runs and Lyndon tables compared with their definitions."""

import random

import numpy as np

from eligo.llm import periodic_runs


def longest_lyndon(text, i):
    ends = range(i + 1, len(text) + 1)
    return max(j - i for j in ends if all(text[i:j] < text[k:j] for k in range(i + 1, j)))


def all_runs(words):
    """Every stretch that keeps a period as far as it can, least periods only."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            start, length = at, end + period - at
            inside = any(s <= start and start + length <= s + n and period % q == 0 for s, n, q in found)
            if end > at and length >= max(24, 3 * period) and not inside:
                found.append((start, length, period))
            at = end + 1
    return sorted(found)


def test_lyndon_tables_match_their_definition():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 20))]
        length, label = periodic_runs.lyndon_words(np.array(text))
        assert length.tolist() == [longest_lyndon(text, i) for i in range(len(text))]
        words = [tuple(text[i: i + n]) for i, n in enumerate(length)]
        assert all((label[i] == label[j]) == (words[i] == words[j]) for i in range(len(text)) for j in range(i))


def test_runs_match_all_periods(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", "x " * 23, "x " * 24, "wörter " * 30_000 + "end"]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 6)):
            few = rng.choice([1, 2, 3, 50])
            root = [f"{rng.choice('aA')}{rng.randrange(few)}" for _ in range(rng.randint(1, 14))]
            words += (root * rng.randint(1, 9))[: rng.randint(1, 90)]
        texts.append("".join(w + rng.choice([" ", "\n", "\t  "]) for w in words))
    rows = [(i if i % 40 else None, t, "kept") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect())
    want = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 30_000, 1)]
        cut = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i or 0, " ".join(w for k, w in enumerate(words) if k not in cut), runs))
    assert got == sorted(want)
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
