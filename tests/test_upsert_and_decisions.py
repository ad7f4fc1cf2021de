"""Upsert ordering and replay, the decision cascade, and key assignment."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from eligo import feeds
from eligo.functions.age import months_age
from eligo.operators import cleaning, decisions, upsert
from eligo.operators.keys import consecutive_keys
from eligo.plans.silver import state_from_cleaned, value_columns

REGIONS = feeds.REGION_MAPPING


def region_rows(spark, rows):
    df = spark.createDataFrame(rows, "raw_data string, file_name string, ingestion_timestamp timestamp_ntz")
    return cleaning.clean(df, REGIONS)


def test_latest_version_wins_and_first_file_stays(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    # Made-up region lines for the test: R1 changes across runs, R2 twice in one run.
    rows = region_rows(spark, [
        ("R1,Pune,MH,IN,LOW", "a.csv", t1),
        ("R1,Pune,MH,IN,HIGH", "b.csv", t2),
        ("R1,Pune,MH,,", "a2.csv", t2),
        ("R2,Goa,GA,IN,MED", "a.csv", t1),
        ("R2,Goa,GA,IN,LOW", "z.csv", t1),
    ])
    state = {r.region_code: r for r in state_from_cleaned(rows, REGIONS).collect()}
    assert (state["R1"].risk_flag, state["R1"].file_name, state["R1"].validated_timestamp) == ("HIGH", "a.csv", t1)
    assert (state["R2"].risk_flag, state["R2"].file_name) == ("LOW", "z.csv")


def test_runs_applied_one_by_one_equal_all_at_once_and_replay_is_harmless(spark):
    days = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    # Made-up region lines for the test.
    batches = [
        [("R1,A,S,IN,LOW", "f1.csv", days[0]), ("R2,B,S,IN,LOW", "f1.csv", days[0])],
        [("R1,A,S,IN,HIGH", "f2.csv", days[1]), ("R3,C,S,IN,MED", "f2.csv", days[1])],
        [("R2,B,S,,", "f3.csv", days[2])],
    ]
    keys, values = [REGIONS.key], value_columns(REGIONS)
    stored = None
    for rows in batches + [batches[1]]:
        changes = state_from_cleaned(region_rows(spark, rows), REGIONS)
        merged = changes if stored is None else upsert.merge(
            stored, changes, keys, values, insert_only=["file_name", "validated_timestamp"])
        # Materialize each version, as a stored table would be.
        stored = spark.createDataFrame(merged.collect(), merged.schema)
    together = state_from_cleaned(region_rows(spark, [r for b in batches for r in b]), REGIONS)
    cols = [REGIONS.key, *values, "file_name", "validated_timestamp"]
    assert sorted(stored.select(cols).collect()) == sorted(together.select(cols).collect())
    assert {r.region_code: r.country for r in stored.collect()}["R2"] == ""


def profile(spark, rows):
    schema = ("customer_id string, customer_name string, age bigint, kyc_status string, region_risk string, "
              "fraud_watchlist boolean, past_claims_count bigint")
    return spark.createDataFrame(rows, schema)


def test_cascade_order_and_edges(spark):
    # Made-up profiles for the test.
    rows = [
        ("w", "n", 40, "NONE", "HIGH", True, 5),
        ("minor", "n", 17, "FULL", "LOW", False, 0),
        ("future", "n", -2, "FULL", "LOW", False, 0),
        ("noage", "n", None, "FULL", "LOW", False, 0),
        ("high", "n", 30, "NONE", "high", False, 9),
        ("spaced", "n", 30, "FULL", " HIGH", False, 0),
        ("critical", "n", 30, "MIN", "CRITICAL", False, 1),
        ("partial", "n", 30, "partial", "LOW", False, 0),
        ("numeric", "n", 30, "2", "LOW", False, 0),
        ("claims", "n", 30, "FULL", "MED", False, 2),
        ("adult", "n", 18, "FULL", "LOW", False, 1),
    ]
    out = {r.customer_id: (r.branch, r.decision_status) for r in decisions.evaluate(profile(spark, rows)).collect()}
    assert out == {
        "w": (1, "REJECT"), "minor": (2, "REJECT"), "future": (2, "REJECT"), "noage": (6, "APPROVE"),
        "high": (3, "REFER"), "spaced": (6, "APPROVE"), "critical": (6, "APPROVE"), "partial": (4, "REFER"),
        "numeric": (6, "APPROVE"), "claims": (5, "REFER"), "adult": (6, "APPROVE"),
    }


def test_age_by_month_difference(spark):
    df = spark.createDataFrame([(dt.date(2008, 2, 14),), (dt.date(2008, 3, 31),), (dt.date(2027, 5, 1),), (None,)],
                               "dob date")
    ages = [r.age for r in df.select(months_age(F.col("dob"), "2026-02-01").alias("age")).collect()]
    assert ages == [18, 17, -1, None]


def test_city_risk_priority(spark):
    # Made-up region rows for the test.
    regions = spark.createDataFrame(
        [("A", "LOW"), ("A", "CRITICAL"), ("A", "high"), ("A", "HIGH"), ("B", "Med"), ("B", " HIGH"),
         ("C", ""), ("C", "LOW")], "city string, risk_flag string")
    got = {r.city: r.city_risk for r in decisions.city_risk(regions).collect()}
    assert got == {"A": "high", "B": "Med", "C": "LOW"}


def test_family_pairs_without_pairwise_join(spark):
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    rules = spark.createDataFrame([("TERM",), ("TERM",), ("health",), ("",)], "product_family string")
    out = decisions.eligibility_matrix(customers, rules)
    assert sorted(map(tuple, out.collect())) == sorted(
        (c, f) for c in ("C1", "C2") for f in ("TERM", "health", ""))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    many = spark.range(10_500).selectExpr("concat('F', id) AS product_family")
    assert decisions.eligibility_matrix(customers, many).distinct().count() == 21_000


def test_consecutive_keys_equal_row_number_with_skew_and_ties(spark):
    # One value holds a third of the rows; NULLs sort first.
    values = [("hot",)] * 300 + [(f"k{i:04d}",) for i in range(600)] + [(None,)] * 5
    df = spark.createDataFrame(values, "v string").repartition(7)
    got = consecutive_keys(df.groupBy("v").agg(F.count(F.lit(1)).alias("n")), ["v"], "key", weight="n")
    want = df.groupBy("v").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "key", F.sum("n").over(Window.orderBy(F.col("v").asc_nulls_first())
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col("n") + 1)
    assert sorted(got.collect(), key=repr) == sorted(want.select("v", "n", "key").collect(), key=repr)


def test_numbering_rows_shuffles_them_once(spark):
    """Rows are numbered where the sort has put them; only the partitions' sizes travel again."""
    rows = spark.range(3000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    got = consecutive_keys(rows, ["v"], "key", start=4)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and "Aggregate" in plan[plan.index("Window"):]
    found = sorted((r.key, r.v) for r in got.collect())
    assert found == [(i + 4, i // 3) for i in range(3000)]
