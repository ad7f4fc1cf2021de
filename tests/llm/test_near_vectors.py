"""Linked vectors compared with all pairs."""

import numpy as np

from eligo.llm import near_vectors as near_vectors_module
from eligo.llm.near_vectors import Crowd, near_vectors, placed


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    size = 24
    base = rng.normal(size=(900, size))
    near = lambda v, n, noise: v + noise * np.linalg.norm(v) / size ** 0.5 * rng.normal(size=(n, size))
    crowd, edge = near(base[0], 300, 0.1), near(base[1], 200, 0.23)  # the second one's members are only partly linked
    small = np.concatenate([near(v, 3, 0.12) for v in base[2:40]])
    vectors = np.concatenate([base, crowd, edge, small, base[:30], 1e200 * base[30:35], np.repeat(base[50:51], 40, 0)])
    vectors = vectors[rng.permutation(len(vectors))]
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    root = np.arange(len(vectors))
    while (least := np.where(linked, root, len(root)).min(axis=1)).tolist() != root.tolist():
        root = least
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("inf")] * size, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, odd[-1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    n = len(vectors)
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(n)}
    want |= {n + i: (0, n + i, True) for i in range(6)} | {n + 6: (1, n + 6, True), n + 7: (1, n + 6, False)}
    assert got == want
    assert near_vectors(table.where("false")).count() == 0


def test_a_crowd_counts_links_without_all_pairs():
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    centre = unit(rng.normal(size=16))
    members, others = unit(centre + 0.03 * rng.normal(size=(80, 16))), unit(centre + rng.uniform(0, 0.2, (300, 1)) * rng.normal(size=(300, 16)))
    crowd = Crowd(centre, np.arange(80), rng.integers(1, 4, 80), members)
    copies = rng.integers(1, 4, 300)
    theirs, mine = crowd.meet(others, copies, 0.95)
    linked = others @ crowd.units.T >= 0.95
    assert 0 < linked.mean() < 1
    assert theirs.tolist() == (linked @ crowd.copies).tolist() and mine.tolist() == (copies @ linked).tolist()


def test_a_vector_meets_few_shards_and_no_link_is_parted(spark):
    rng = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    vectors, pivots = unit(rng.normal(size=(3000, 6))), unit(rng.normal(size=(100, 6)))
    rows = [(str(i), i, 1, v.tobytes()) for i, v in enumerate(vectors)]
    distinct = spark.createDataFrame(rows, "key string, vec_id long, copies long, vector binary")
    dealt = placed(distinct, {48: pivots}, "<f8", 0.95).select("vec_id", "shard", "guest").toPandas()
    home = dealt[~dealt.guest].set_index("vec_id").shard.sort_index()
    assert home.index.tolist() == list(range(3000)) and home.nunique() > 90
    meets = set(zip(dealt.vec_id, dealt.shard))
    one, two = np.nonzero(np.triu(vectors @ vectors.T >= 0.95, 1))
    assert len(one) > 1000
    assert all((a, home[b]) in meets or (b, home[a]) in meets for a, b in zip(one.tolist(), two.tolist()))
    assert len(dealt) < 20 * len(vectors)


def test_links_across_shards_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "SHARD", 100)
    monkeypatch.setattr(near_vectors_module, "GUESTS", 50)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 5))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= linked).all() and found.sum() >= 0.99 * linked.sum()
