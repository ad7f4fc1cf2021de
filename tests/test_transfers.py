"""Groups of customers over shared claims: hand-built rows, random ones against plain Python, and reference SQL."""

import random

import pytest

from eligo.operators.transfers import transfer_groups
from eligo.plans import transfers
from tests.helpers import assert_same, duck, folder


def plain(claims, listed):
    holders, near = {}, {}
    for claim, customer in claims:
        if customer and customer.strip(" "):
            holders.setdefault(claim, set()).add(customer)
    shared = {c: h for c, h in holders.items() if len(h) > 1}
    for members in shared.values():
        for m in members:
            near.setdefault(m, set()).update(members - {m})
    rows = set()
    for start in near:
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        rows.add((start, min(group), len(near[start]), sum(start in h for h in shared.values()), len(group), len(group & listed)))
    return rows


def random_claims(seed):
    """Made-up claims: two that most customers share, many small ones, repeats and blanks."""
    rng = random.Random(seed)
    people = [f"C{i}" for i in range(90)]
    rows = [("hot", p) for p in people[:40]] + [("warm", p) for p in people[10:45]]
    rows += [(f"k{rng.randrange(60)}", rng.choice(people)) for _ in range(90)]
    return rows + rows[:20] + [("hot", None), ("hot", " "), ("k1", "")]


CHAIN = [(f"k{i}", f"C{i + d:02}") for i in range(30) for d in (0, 1)]


@pytest.mark.parametrize("claims", [random_claims(1), random_claims(2), CHAIN, [("k", "A"), ("k", "a"), ("m", "A")], [("k", "A")]],
                         ids=["random", "other", "chain", "case", "single"])
def test_groups_match_a_plain_search(spark, claims):
    listed = {"C3", "C17", "C50", "a"}
    flags = spark.createDataFrame([(c, True) for c in listed] + [("C4", False), ("C5", None)], "customer_id string, on_watchlist boolean")
    got = transfer_groups(spark.createDataFrame(claims, "claim_id string, customer_id string"), flags).collect()
    assert len(got) == len({r.customer_id for r in got}) and set(map(tuple, got)) == plain(claims, listed)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference(spark, scale):
    path = folder(scale)
    assert_same(transfers.claim_transfer_groups(spark, path), duck(path), transfers.CLAIM_TRANSFER_GROUPS)
