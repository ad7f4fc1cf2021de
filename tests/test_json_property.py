"""The strict JSON-object check against Python's json module (duplicate keys
and NaN rejected) on generated documents and damaged copies of them."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eligo.functions.json import document


def python_strict(text: str) -> bool:
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except ValueError:
        return False
    return isinstance(value, dict)


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=6))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text(max_size=4), inner, max_size=3)),
                      max_leaves=6)
objects = st.dictionaries(st.text(max_size=5), values, max_size=4)


def damaged(doc: dict, how: int, cut: int) -> str:
    text = json.dumps(doc)
    if how == 0:
        return text
    if how == 1:
        return text[: max(1, cut % len(text))]
    if how == 2:
        return text + [" x", "}", ", {}", "], [1", " ", "\n"][cut % 6]
    if how == 3 and doc:
        key = json.dumps(next(iter(doc)))
        return "{" + f"{key}: 1, " + text[1:]
    if how == 4:
        return "[" + text + "]"
    return " " + text + " "


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(objects, st.integers(0, 5), st.integers(0, 10**6)), min_size=20, max_size=40))
def test_document_matches_python(spark, cases):
    texts = [damaged(doc, how, cut) for doc, how, cut in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(document(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [python_strict(t) for t in texts], [
        (t, g) for t, g in zip(texts, got) if g != python_strict(t)][:3]
