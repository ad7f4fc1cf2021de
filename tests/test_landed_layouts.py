"""Landed data in the layouts and spellings that feeds really have."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from eligo import feeds
from eligo.operators import cleaning, decisions
from eligo.plans import incremental, mart
from tests.helpers import folder


def test_validated_table_from_a_folder_of_files(spark, tmp_path):
    source = spark.read.parquet(f"{folder('sf0.001')}/region_mapping_raw.parquet")
    source.repartition(3).write.parquet(f"{tmp_path}/many/region_mapping_raw.parquet")
    many = incremental.silver_region_mapping(spark, f"{tmp_path}/many")
    one = incremental.silver_region_mapping(spark, folder("sf0.001"))
    assert sorted(many.collect(), key=repr) == sorted(one.collect(), key=repr) != []


def test_later_star_schema_loads_keep_keys_and_facts(spark, tmp_path):
    log = spark.read.parquet(f"{folder('sf0.001')}/eligibility_log.parquet")
    parts = {"a": log.filter("policy_code > 'PLC-0015'"), "b": log.filter("policy_code <= 'PLC-0020'")}
    for name, part in parts.items():
        part.write.parquet(f"{tmp_path}/{name}/eligibility_log.parquet")
        spark.read.parquet(f"{folder('sf0.001')}/applicant_dim_loaded.parquet").write.parquet(f"{tmp_path}/{name}/applicant_dim_loaded.parquet")

    def facts(load):
        read = lambda name: spark.read.parquet(f"{tmp_path}/mart/{name}")
        return sorted(map(tuple, read("fact_eligibility_results").filter(F.col("load_id") == load)
                          .join(read("dim_policy"), "policy_key").join(read("dim_rules"), "rule_key")
                          .select("fact_id", "policy_id", "rule_name", "applicant_key", "date_key").collect()))

    mart.load_star_schema(spark, f"{tmp_path}/a", f"{tmp_path}/mart", "a").collect()
    before = facts("a")
    mart.load_star_schema(spark, f"{tmp_path}/b", f"{tmp_path}/mart", "b").collect()
    assert facts("a") == before
    mart.load_star_schema(spark, f"{tmp_path}/a", f"{tmp_path}/mart", "a").collect()
    assert [f[1:4] for f in facts("a")] == [f[1:4] for f in before]
    ids = [f[0] for f in facts("a") + facts("b")]
    assert len(ids) == len(set(ids)) > 0


def test_more_families_than_fit_one_array_value(spark):
    customers = spark.range(5).select(F.concat(F.lit("C"), "id").alias("customer_id"))
    rules = spark.range(12_000).select(F.col("id").cast("string").alias("product_family"))
    pairs = decisions.eligibility_matrix(customers, rules)
    assert pairs.count() == pairs.distinct().count() == 60_000


def test_json_numbers_keep_their_text_and_blank_records_are_malformed(spark):
    # Made-up records for the test.
    rows = [('{"customer_id": "C1", "kyc_level": 2.50}',), ('{"customer_id": 1e2}',), ("",), ("   ",), (None,)]
    landed = spark.createDataFrame(rows, "json_payload string").withColumns(
        {"file_name": F.lit("f"), "ingestion_timestamp": F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")})
    got = {(r.customer_id, r.kyc_level, r.reject_reason) for r in cleaning.clean_kyc(landed).collect()}
    assert got == {("C1", "2.50", None), ("1e2", None, None), (None, None, "malformed")}
    assert cleaning.clean(landed, feeds.KYC_RECORDS).count() == 2
