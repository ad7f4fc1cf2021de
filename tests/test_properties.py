"""Properties: batch order independence of the upsert reduction, and results
that do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eligo import feeds
from eligo.operators import cleaning, upsert
from eligo.plans import decisions
from eligo.plans.silver import state_from_cleaned, value_columns
from tests.helpers import folder

REGIONS = feeds.REGION_MAPPING
COLUMNS = [REGIONS.key, *value_columns(REGIONS), "file_name", "validated_timestamp"]

# Made-up region records: few keys so versions collide, some blank keys.
record = st.tuples(st.sampled_from(["R1", "R2", "R3", " "]), st.sampled_from(["Pune", "Goa", ""]),
                   st.sampled_from(["LOW", "HIGH", " HIGH", ""]), st.sampled_from(["a.csv", "b.csv"]))
runs = st.lists(st.lists(record, min_size=1, max_size=4), min_size=1, max_size=4)


def landed(spark, batch, day):
    rows = [(f"{k},{c},S,IN,{r}", f, dt.datetime(2025, 1, day)) for k, c, r, f in batch]
    return spark.createDataFrame(rows, "raw_data string, file_name string, ingestion_timestamp timestamp_ntz")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=runs)
def test_runs_one_by_one_equal_all_at_once(spark, batches):
    keys, values = [REGIONS.key], value_columns(REGIONS)
    stored = None
    everything = None
    for day, batch in enumerate(batches, start=1):
        rows = landed(spark, batch, day)
        everything = rows if everything is None else everything.unionByName(rows)
        changes = state_from_cleaned(cleaning.clean(rows, REGIONS), REGIONS)
        merged = changes if stored is None else upsert.merge(
            stored, changes, keys, values, insert_only=["file_name", "validated_timestamp"])
        stored = spark.createDataFrame(merged.collect(), merged.schema)
    together = state_from_cleaned(cleaning.clean(everything, REGIONS), REGIONS)
    got = sorted(map(tuple, stored.select(COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, together.select(COLUMNS).collect()), key=repr)
    assert got == want
    assert len({r[0] for r in got}) == len(got)


def test_decisions_do_not_depend_on_partitioning(spark):
    path = folder("sf0.001")
    base = sorted(map(tuple, decisions.eligibility_decisions(spark, path).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert sorted(map(tuple, decisions.eligibility_decisions(spark, path).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
