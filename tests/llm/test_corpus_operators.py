"""Operators that relate documents to each other, compared with plain versions on small rows."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eligo.llm import block_labeller, mixing, near_duplicates, page_text, repeated_text
from eligo.llm.page_blocks import blocks
from eligo.operators.components import components


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 31)} | {100 + i: 100 for i in range(40)} | {200: 200, 201: 200, 202: 200}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "One TWO", "one"]
    for _ in range(6):
        base = sentence(rng, 150).split()
        for copy in range(25):  # copies drift apart, so that some link only through others
            base = [sentence(rng, 1) if rng.random() < 0.012 else w for w in base]
            texts += [" ".join(base)] * (1 + copy % 2)
    texts += [sentence(rng, 60) for _ in range(30)]
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i: i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == {3 * i: (len(sets[i]), 3 * root[i], root[i] == i) for i in range(len(texts))}


def test_mix_meets_targets_and_bounds(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(0, 300)), s) for i, s in enumerate(rng.choices(["a", "b", "c", None, "tiny"], [40, 5, 20, 9, 1], k=400))]
    rows += [(900, None, "b"), (901, "one", "zero"), (902, sentence(rng, 9000), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=repr) and len(got) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source], taken[r.source] = sizes.get(r.source, 0) + r.size, taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    open_, want, left = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * 2)), {}, sum(sizes.values())
    while True:  # share by weight, hold back sources above their limit, and share again
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * sizes[s]
            left -= want[s]
            del open_[s]
    want |= share
    assert targets == pytest.approx(want) and all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert mixing.mix(docs.where("doc_id < 0")).count() == 0


def test_mix_counts_repeated_rows_each_for_itself(spark):
    rows = [(7, "one two three", "a")] * 5 + [(None, "four five", "b")] * 3 + [(8, None, None)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block=4).collect()
    assert len(got) == 9 and all(r.taken <= 3 * r.size for r in got)
    for source in "ab":
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1


def test_stages_keep_the_columns_of_documents(spark):
    """Columns called like those the stages add come through unchanged, and rows without an id stay."""
    rng = random.Random(21)
    rows = [(i or None, sentence(rng, 60), "en", f"s{i % 2}", i, f"t{i}", i / 2) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy long, times string, score double")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.schema.names == docs.schema.names and sorted(map(tuple, known.collect()), key=str) == sorted(rows, key=str)
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(99).cast("long"))), "")
    assert sorted(map(tuple, single.collect()), key=str) == sorted(rows, key=str)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= set(rows) and mixed[0].__fields__ == docs.columns
    for _, stage in corpus_pipeline.STAGES[:2] + corpus_pipeline.STAGES[3:4]:
        assert stage(spark, docs.where("false"), "").count() == 0


def test_mixed_documents_meet_targets_with_long_texts(spark):
    rng = random.Random(9)
    rows = [(i, "word " * rng.randint(1500, 4000), s) for i, s in enumerate("abc" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    given = dict(corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect())
    assert given == {s: pytest.approx(target, rel=0.15) for s, target in targets.items()}


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(2)
    passage = sentence(rng, 90)
    rows = [(i, f"{sentence(rng, 20 + 7 * i)} {passage} {sentence(rng, 30)}") for i in range(8)]
    rows += [(50 + i, f"{sentence(rng, 200)} all rights reserved by the owner") for i in range(20)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    got = {r.doc_id: r for r in repeated_text.documents_with_repeats(docs).collect()}
    assert set(got) == set(range(8)) and got[0].removed_words == 0 and min(got[i].removed_words for i in range(1, 8)) > 60
    left = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    middle = " ".join(passage.split()[30:60])
    assert [middle in left[i] for i in range(8)] == [True] + [False] * 7
    assert all(left[i] == text for i, text in rows if i not in got)


def test_first_copy_of_a_passage_stays_though_its_phrases_are_common(spark):
    rng = random.Random(3)
    passage = sentence(rng, 90).split()
    rows = [(i, f"{sentence(rng, 60)} {' '.join(passage[9 * i: 9 * i + 12])} {sentence(rng, 60)}") for i in range(10)]
    rows += [(20 + i, f"{sentence(rng, 30)} {' '.join(passage)} {sentence(rng, 30)}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.words, s.first) for s in r.spans] for r in repeated_text.documents_with_repeats(docs).collect()}
    assert got == {20: [(90, True)], 21: [(90, False)], 22: [(90, False)]}
    left = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert left[20] == dict(rows)[20] and not {*passage} & {*left[21].split(), *left[22].split()}


def test_passages_are_those_of_over_fifty_shared_words(spark):
    rng = random.Random(6)
    shared = [sentence(rng, n).split() for n in (40, 50, 51, 52, 60, 75, 130)]
    texts = [" ".join(w for _ in range(3) for w in sentence(rng, rng.randint(0, 30)).split() + rng.choice(shared)[rng.randint(0, 3):]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    holders = {}
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 50):
            holders.setdefault(tuple(words[at: at + 51]), set()).add(i)
    want = {}
    for i, text in enumerate(texts):
        words, repeated, later = text.split(), set(), set()
        for at in range(len(words) - 50):
            found = holders[tuple(words[at: at + 51])]
            repeated |= set(range(at, at + 51)) if len(found) > 1 else set()
            later |= set(range(at, at + 51)) if min(found) < i else set()
        if repeated:
            want[i] = (len(repeated), len(later), [words[k] for k in sorted(later)])
    got = {r.doc_id: (r.repeated_words, r.removed_words, [w for s in r.spans if not s.first for w in texts[r.doc_id][s.start: s.end].split()])
           for r in repeated_text.documents_with_repeats(docs).collect()}
    assert got == want


def test_blocks_of_broken_pages():
    page = ("<title>no</title><script>var x='</p>';</script><div class='a b'><p>One &amp; <b>two<br>three<p>Four</div>"
            "<!-- hidden --><ul><li>Five<li>Six &eacute</ul>tail <p clas")
    assert [b.text for b in blocks(page)] == ["One & two three", "Four", "Five", "Six é", "tail"]
    assert blocks("") == [] and [b.text for b in blocks("a < b &am")] == ["a < b &am"]


def test_labeller_finds_articles_of_unseen_pages(spark):
    model = block_labeller.train()
    rng = np.random.default_rng(123)
    right = total = 0
    for _ in range(100):
        page, main = block_labeller.composed_page(rng)
        found = blocks(page)
        right += sum((b.text in main) == label for b, label in zip(found, model.label([found])[0]))
        total += len(found)
    assert right / total > 0.97
    story = "The river rose again on Monday, and the old bridge held."
    page = f"<nav><a href=/>Home</a></nav><article><h1>Floods</h1><p>{html.escape(story)}</p></article><footer>&copy; 2024 All rights reserved</footer>"
    rows = [(1, "u", page), (2, None, None), (3, "u", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert got == {1: f"Floods\n{story}", 2: "", 3: ""}


def test_every_word_of_a_block_counts():
    """Two long blocks that differ only in their middle are not the same to the labeller."""
    ends = "one two three four five six"
    shown = [blocks(f"<p>{ends} {middle} {ends}</p>") for middle in ("river bridge water " * 5, "cookies consent accept " * 5)]
    first, second = map(block_labeller.features, shown)
    assert (first != second).any()


def test_shards_of_a_mix_draw_from_all_sources(spark, tmp_path):
    targets = spark.createDataFrame([("a", 60_000, 60_000.0), ("b", 30_000, 30_000.0), (None, 5_000, 15_000.0)], "source string, source_size long, target double")
    mixed = mixing.draw_mix(targets, f"{tmp_path}/mix", block=10, shard=5_000)
    counts = {(r.shard, r.source): r.blocks for r in mixing.shard_counts(mixed).collect()}
    shards = {shard for shard, _ in counts}
    assert len(shards) == 21
    for source, blocks_drawn in (("a", 6000), ("b", 3000), (None, 1500)):
        drawn = [counts.get((shard, source), 0) for shard in shards]
        mean = blocks_drawn / len(shards)
        spread = sum((n - mean) ** 2 for n in drawn) / mean  # near the number of shards for a multinomial draw, 0 for fixed shares
        assert sum(drawn) == blocks_drawn and 5 < spread < 60
    places = mixed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("top")).collect()
    assert all(r.n == r.d == r.top for r in places)


def test_near_duplicates_in_a_crowd_are_linked(spark, monkeypatch):
    """Texts of one template fill a region many times over; the linked pairs among them still meet."""
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    monkeypatch.setattr(near_duplicates, "CELL", 8)
    rng = random.Random(12)
    template, texts = sentence(rng, 120).split(), []
    for i in range(400):
        own = sentence(rng, 13).split()
        texts.append(" ".join(template + own))
        if i % 4 == 0:
            texts.append(" ".join(template + own[:9] + sentence(rng, 4).split()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    sets = [set(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    percent = 86
    linked = {(i, j) for i in range(len(texts)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
    root = list(range(len(texts)))
    for i, j in sorted(linked):
        a, b = sorted((root[i], root[j]))
        root = [a if r == b else r for r in root]
    assert len(linked) == 100
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 3, percent).collect()} == dict(enumerate(root))


def test_rare_shingles_need_no_row_for_every_shingle(spark):
    """Each document gives its rarest shingles alone; no join or shuffle takes the others."""
    rng = random.Random(13)
    template = sentence(rng, 98)
    docs = spark.createDataFrame([(i, f"{template} {sentence(rng, 2)} {'same end' if i < 2 else ''}") for i in range(60)], "doc_id long, text string")
    rare = near_duplicates.rare_shingles(docs, 3, 85)
    plan = rare._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    rows = rare.collect()
    assert len(rows) < 60 * 17 and {r.n for r in rows} == {98, 100}
    holders = {}
    for r in rows:
        holders.setdefault(r.shingle, set()).add(r.doc_id)
    assert all(any({i, i + 1} <= h for h in holders.values()) for i in range(59))


def test_wanted_texts_are_found_before_the_shuffle(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i}") for i in range(1000)] + [(None, "none")], "doc_id int, text string")
    wanted = spark.createDataFrame([(5, "a"), (5, "b"), (899, "c"), (-4, "d")], "doc_id long, mark string")
    got = near_duplicates.with_texts(docs, wanted)
    assert sorted(map(tuple, got.collect())) == [(5, "text 5", "a"), (5, "text 5", "b"), (5, "text 905", "a"), (5, "text 905", "b"), (899, "text 899", "c")]
    plan = near_duplicates.with_texts(docs, wanted.hint("merge"))._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan.lower()


def test_components_of_the_first_search_are_looked_up_once(spark, monkeypatch):
    """The search in crowded regions reads the components found so far instead of joining them anew at each use."""
    plans, groups = [], near_duplicates.crowded_groups

    def planned(rare, sketched, at_least):
        plans.append(sketched._jdf.queryExecution().optimizedPlan().toString())
        return groups(rare, sketched, at_least)

    monkeypatch.setattr(near_duplicates, "crowded_groups", planned)
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(6)], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicates(docs, 3, 85).orderBy("doc_id").collect()] == [0, 0, 2, 2, 4, 4]
    assert len(plans) == 1 and "node" not in plans[0] and "component" in plans[0]
