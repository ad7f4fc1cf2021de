"""Masking by role, payload masking and per-role publishing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eligo import feeds
from eligo.operators import governance as gov
from eligo.plans import governance, reference_sql
from tests.helpers import assert_same, duck, folder

SCALES = ["sf0.001", "odd"]


def test_mask_keeps_untagged_and_masks_null_and_empty(spark):
    # Made-up customer rows for the test.
    df = spark.createDataFrame(
        [("C1", "Ann Lee", "F", "9.1E+11", "a@x.example"), ("C2", None, "M", "", None)],
        "customer_id string, full_name string, gender string, mobile_number string, email string")
    tagged = gov.tag_columns(df, feeds.PII_TAGS)
    for role in ("SALESPERSON", "DATA_USER", "manager"):
        rows = gov.mask_tagged(tagged, role).collect()
        assert {r.full_name for r in rows} == {gov.MASK}
        assert {r.mobile_number for r in rows} == {gov.MASK}
        assert {r.email for r in rows} == {gov.MASK}
        assert [r.gender for r in rows] == ["F", "M"]
    for role in gov.PRIVILEGED_ROLES:
        assert gov.mask_tagged(tagged, role).collect() == tagged.collect()
    out = gov.mask_tagged(tagged, "SALESPERSON")
    assert gov.tagged_columns(out) == feeds.PII_TAGS


def test_payload_mask_adds_missing_name_and_keeps_other_keys(spark):
    # Made-up explanations for the test; the second has no customer_name key.
    df = spark.createDataFrame(
        [('{"age":30,"customer_name":"Zoë","fraud_watchlist":false,"kyc_status":"FULL",'
          '"past_claims_count":0,"product_family":"TERM","region_risk":"LOW"}',),
         ('{"fraud_watchlist":true,"kyc_status":"NONE","past_claims_count":3,'
          '"product_family":"health","region_risk":" HIGH"}',)], "decision_details string")
    out = [json.loads(r[0]) for r in df.select(gov.masked_payload(F.col("decision_details"))).collect()]
    assert out[0] == {"age": 30, "customer_name": gov.MASK, "fraud_watchlist": False, "kyc_status": "FULL",
                      "past_claims_count": 0, "product_family": "TERM", "region_risk": "LOW"}
    assert out[1] == {"customer_name": gov.MASK, "fraud_watchlist": True, "kyc_status": "NONE",
                      "past_claims_count": 3, "product_family": "health", "region_risk": " HIGH"}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", [
    ("mask_tagged_columns", governance.mask_tagged_columns, reference_sql.MASK_TAGGED_COLUMNS),
    ("mask_decision_payload", governance.mask_decision_payload, reference_sql.MASK_DECISION_PAYLOAD),
    ("preview_table", governance.preview_table, reference_sql.PREVIEW_TABLE),
])
def test_matches_reference(spark, scale, name, job, sql):
    path = folder(scale)
    assert_same(job(spark, path), duck(path), sql)


def test_publish_writes_only_allowed_tables(spark, tmp_path):
    target = str(tmp_path / "published")
    path = folder("sf0.001")
    result = {(r.role, r.table_name): (r.rows, r.masked)
              for r in governance.publish_for_role(spark, path, target=target).collect()}
    assert set(os.listdir(target)) == {"ACCOUNTADMIN", "MANAGER", "SALESPERSON"}
    assert sorted(os.listdir(os.path.join(target, "SALESPERSON"))) == ["decision_output"]
    assert len([k for k in result if k[0] == "MANAGER"]) == 7
    assert result[("SALESPERSON", "decision_output")][1] is True
    assert not any(masked for (role, _), (_, masked) in result.items() if role != "SALESPERSON")
    sales = spark.read.parquet(os.path.join(target, "SALESPERSON", "decision_output"))
    names = {json.loads(r.decision_details).get("customer_name") for r in sales.collect()}
    assert names == {gov.MASK}
    assert result[("SALESPERSON", "decision_output")][0] == result[("MANAGER", "decision_output")][0]


def test_publishing_reads_the_landed_rows_only_to_write_the_tables(spark):
    report = governance.publish_for_role(spark, folder("sf0.001"))
    assert folder("sf0.001") not in report._jdf.queryExecution().toString()
