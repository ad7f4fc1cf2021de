"""Merges that know what they changed."""

import datetime as dt

import pytest

from eligo import feeds
from eligo.plans import merging, merging_sql
from eligo.plans.silver import validated
from eligo.sources import merged
from tests.helpers import assert_same, duck, folder, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_merge_log_and_tables_match_reference(spark, scale, tmp_path):
    path, target = folder(scale), str(tmp_path)
    log = merging.silver_merge_log(spark, path, target)
    assert_same(log, duck(path), merging_sql.SILVER_MERGE_LOG)
    for feed in feeds.FEEDS:
        merges = log.filter(log.feed == feed.name).count()
        got = merging.read_merged(spark, feed, target, merges).select(*feed.fields)
        assert spark_rows(got) == spark_rows(validated(spark, path, feed).select(*feed.fields))


def test_a_batch_writes_only_its_changes(spark, tmp_path):
    # Made-up region lines for the test.
    def rows(records, day):
        return spark.createDataFrame([(r, f"region_mapping_{day:%Y%m%d}_0000_1.csv", day) for r in records],
                                     "raw_data string, file_name string, ingestion_timestamp timestamp_ntz")

    region, target = feeds.REGION_MAPPING, str(tmp_path)
    january, april = dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1)
    first = rows([f"R{i},Pune,MH,IN,LOW" for i in range(300)], january)
    second = rows(["R7,Pune,MH,IN,HIGH", "R8,Pune,MH,IN,LOW", "R300,Goa,GA,IN,", ",x,,,", ",,,,", ",,,,"], april)
    third = rows(["R300,Goa,GA,IN,", "R7,Pune,MH,IN,LOW"], dt.datetime(2025, 7, 1))
    for number, batch in ((0, first), (1, second), (1, second), (2, second), (3, third)):  # one repeated after a failure, one sent twice
        merging.merge_landed(batch, region, target, number, april.date())
    log = [(r.inserted, r.updated, r.unchanged, r.rejected)
           for r in spark.read.parquet(f"{target}/log/feed={region.name}").orderBy("merge").collect()]
    assert log == [(300, 0, 0, 0), (1, 1, 1, 3), (0, 0, 3, 3), (0, 1, 1, 0)]
    written = [spark.read.parquet(merged._path(f"{target}/validated/{region.name}", 1, n)).count() for n in (0, 1, 3)]
    assert written == [300, 2, 1]
    after = {n: {r.region_code: (r.risk_flag, r.validated_timestamp) for r in merging.read_merged(spark, region, target, n).collect()} for n in (1, 3, 4)}
    assert [len(t) for t in after.values()] == [300, 301, 301]
    assert [t["R7"] for t in after.values()] == [("LOW", january), ("HIGH", january), ("LOW", january)]


def test_gathered_merges_read_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "GATHERED", 2)
    root, want = str(tmp_path), {}
    for n in range(6):
        batch = {f"k{i}": f"v{n}" if i % 3 else "same" for i in range(n, n + 4)}
        want |= batch
        merged.merge(spark.createDataFrame(list(batch.items()), "k string, v string"), root, "k", ["v"], n, buckets=3)
        assert dict(merged.read(spark, root, "k", "k string, v string", n + 1).collect()) == want
    assert merged._folders(spark, root, 6) == [merged._path(root, 2, 5), merged._path(root, 4, 3)]
