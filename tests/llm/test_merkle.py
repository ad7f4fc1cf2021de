"""Proofs compared with trees built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eligo.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i: i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def path_of(levels, at):
    path = []
    for level in levels[:-1]:
        run = at - at % 8
        path.append(("".join(level[run: at]), "".join(level[at + 1: run + 8])))
        at //= 8
    return path


@pytest.mark.parametrize("block", [8, 4096])
def test_proofs_match_whole_trees(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sizes = {None: 3, "": 1, "de": 9, "en": 700, "fr": 64, "zu": 1}
    rows = [(None if i == 5 else 7 * i, lang, None if i % 9 == 2 else f"Text {i} é", "x")
            for lang, size in sizes.items() for i in range(size)] + [(14, "de", None, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(4)
    leaves = docs.withColumn("leaf", merkle.record_digest(["doc_id", "text"]))
    got = {}
    for r in merkle.proofs(leaves).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect():
        assert r.folded == r.root
        got.setdefault((r.lang, r.doc_id, r.leaf), []).append((r.subroot, r.root, [tuple(s) for s in r.path]))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees, order = {}, {}
    for lang in sorted(sizes, key=lambda x: (x is not None, x or "")):
        order[lang] = sorted(((i, digest(field(i), field(t))) for i, own, t, _ in rows if own == lang), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[lang] = levels_of([leaf for _, leaf in order[lang]])
    top = levels_of([levels[-1][0] for levels in trees.values()])
    want = {}
    for k, (lang, levels) in enumerate(trees.items()):
        for i, (doc_id, leaf) in enumerate(order[lang]):
            want.setdefault((lang, doc_id, leaf), []).append((levels[-1][0], top[-1][0], path_of(levels, i) + path_of(top, k)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_a_changed_record_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"T{i}") for i in range(20)], "doc_id long, lang string, text string")
    proved = merkle.proofs(docs.withColumn("leaf", merkle.record_digest(["text"])))
    changed = merkle.folded(merkle.record_digest([F.lower("text")]), F.col("path"))
    assert proved.where(changed == F.col("root")).count() == 0
    assert merkle.proofs(docs.where("false").withColumn("leaf", F.lit(""))).count() == 0
