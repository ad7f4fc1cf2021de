"""JSON feeds stored as documents."""

import datetime as dt

import pytest

from eligo import feeds
from eligo.operators import cleaning
from eligo.plans import documents, documents_sql
from eligo.sources import documents as stored
from eligo.sources.tables import read_feed
from tests.helpers import assert_same, duck, folder, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_keys_match_reference(spark, scale, tmp_path):
    path = folder(scale)
    assert_same(documents.json_key_inventory(spark, path, str(tmp_path)), duck(path), documents_sql.JSON_KEY_INVENTORY)
    for feed in feeds.JSON_FEEDS:
        kept = spark.read.parquet(f"{tmp_path}/{feed.name}")
        assert spark_rows(cleaning.clean(kept, feed)) == spark_rows(cleaning.clean(read_feed(spark, path, feed), feed))


def test_keys_of_odd_records(spark, tmp_path):
    # Made-up records for the test.
    records = ['{"customer_id": "A", "a b": null, "Customer_id": {"in": 1}}', '{"customer_id": 2.50, "t\\u0061g.x": [true], "a b": ""}',
               '{"customer_id": 1, "customer_id": 2}', '{"cut": ', "[1]", None]
    day = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(r, f"kyc_{i % 2}", day + dt.timedelta(i)) for i, r in enumerate(records)],
                                 "json_payload string, file_name string, ingestion_timestamp timestamp_ntz")
    stored.store(rows, feeds.KYC_RECORDS, f"{tmp_path}/kyc")
    kept = spark.read.parquet(f"{tmp_path}/kyc")
    assert {(r.key, r.value_type, r.records) for r in stored.keys(kept).collect()} == {
        ("customer_id", "string", 1), ("customer_id", "number", 1), ("Customer_id", "object", 1), ("a b", "null", 1), ("a b", "string", 1), ("tag.x", "array", 1)}
    assert sorted(r.json_payload or "" for r in kept.collect()) == sorted(r or "" for r in records)
    cleaned = cleaning.clean(kept, feeds.KYC_RECORDS)
    assert [r.customer_id for r in cleaned.filter("reject_reason IS NULL").orderBy("ingestion_timestamp").collect()] == ["A", "2.50"]


def test_reading_a_key_reads_only_that_key(spark, tmp_path):
    stored.store(read_feed(spark, folder("sf0.001"), feeds.KYC_RECORDS), feeds.KYC_RECORDS, f"{tmp_path}/kyc")
    from pyspark.sql import functions as F

    level = spark.read.parquet(f"{tmp_path}/kyc").select(F.try_variant_get("document", "$.kyc_level", "string"))
    plan = level._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<document:struct<0:string>>" in plan
