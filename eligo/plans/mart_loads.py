"""Star schema tables that grow load by load.

Dimensions only grow: a stored member keeps its row and key, and a load appends the
members it sees first.  Each load has its own partition of facts and its own range
of fact ids, so it can run again at any time without touching other loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.operators import mart
from eligo.session import side_by_side
from eligo.sources import fs

DIMENSIONS = ("dim_applicant", "dim_policy", "dim_rules", "dim_date")
FACTS = "fact_eligibility_results"
FACT_IDS = 1 << 40  # ids set aside for the facts of one load

_EMPTY = {
    "dim_policy": "policy_key long, policy_id string, policy_name string, policy_type string, "
                  "coverage_amount decimal(15,2), base_premium decimal(10,2)",
    "dim_rules": "rule_key long, rule_id string, rule_name string, rule_category string, rule_description string",
    "dim_date": "date_key int, full_date date, day_name string, month_name string, calendar_year int, quarter int",
}


def _load_number(spark: SparkSession, target: str, load_id: str) -> int:
    """The place of a load in the order in which loads first ran, from 0; noted before its facts are written."""
    path = f"{target}/loads"
    held = fs.exists(spark, f"{path}/_SUCCESS")
    own, count = spark.read.parquet(path).agg(
        F.min(F.when(F.col("load_id") == load_id, F.col("number"))), F.max("number") + 1).first() if held else (None, 0)
    if own is None:
        spark.createDataFrame([(load_id, count)], "load_id string, number long").coalesce(1).write.mode("append").parquet(path)
    return count if own is None else own


def write_load(log: DataFrame, seed_applicants: DataFrame, target: str, load_id: str) -> dict[str, str]:
    """Add the members and days that ``log`` brings to the dimensions under ``target``,
    then write its facts in place of those that ``load_id`` had.  Returns the tables' paths.

    A new applicant dimension starts with ``seed_applicants``.  One load runs at a time."""
    spark = log.sparkSession
    paths = {name: f"{target}/{name}" for name in (*DIMENSIONS, FACTS)}
    stored = {name for name in DIMENSIONS if fs.exists(spark, f"{paths[name]}/_SUCCESS")}
    held = {name: spark.read.parquet(paths[name]) if name in stored
            else spark.createDataFrame([], _EMPTY[name]) if name in _EMPTY
            else seed_applicants.select(*mart.APPLICANT_COLUMNS) for name in DIMENSIONS}

    def write_dimension(name: str) -> None:
        added = mart.new_days(log, held[name]) if name == "dim_date" else mart.new_members(log, name, held[name])
        if name in stored:
            added.write.mode("append").parquet(paths[name])
        else:
            held[name].unionByName(added).write.mode("overwrite").parquet(paths[name])

    side_by_side(spark, write_dimension, DIMENSIONS)
    start = _load_number(spark, target, load_id) * FACT_IDS + 1
    dims = [spark.read.parquet(paths[name]) for name in DIMENSIONS[:3]]
    mart.number_facts(mart.fact_rows(log, *dims), start).write.mode("overwrite").parquet(f"{paths[FACTS]}/load_id={load_id}")
    return paths


def monthly(log: DataFrame) -> dict[str, DataFrame]:
    """The log's rows by month of check, as ``yyyy-MM``, in order; rows without a time come last as ``undated``."""
    at = F.col("check_timestamp")
    months = [r.m for r in log.select(F.to_date(F.trunc(at, "month")).alias("m")).distinct().collect()]
    loads = {}
    for first in sorted(m for m in months if m):
        after = (first + dt.timedelta(days=31)).replace(day=1)
        # bounds of the column itself let the scan skip other months
        loads[f"{first:%Y-%m}"] = log.filter((at >= F.lit(str(first)).cast("timestamp_ntz")) & (at < F.lit(str(after)).cast("timestamp_ntz")))
    if None in months:
        loads["undated"] = log.filter(at.isNull())
    return loads


def loaded_facts(spark: SparkSession, target: str) -> DataFrame:
    """load_id, policy_id, facts, eligible, applicants, fact_ids: what each load wrote
    for each policy; ``fact_ids`` counts the facts whose id no other fact has."""
    facts = spark.read.schema("fact_id long, applicant_key long, policy_key long, is_eligible int, load_id string").parquet(f"{target}/{FACTS}")
    keys = ["load_id", "policy_key"]
    ids = facts.groupBy("fact_id").agg(F.count(F.lit(1)).alias("n"), *[F.min(k).alias(k) for k in keys]) \
        .filter(F.col("n") == 1).groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_ids"))
    # an applicant checked very often is one row from here on
    people = facts.groupBy(*keys, "applicant_key").agg(F.count(F.lit(1)).alias("n"), F.sum("is_eligible").alias("eligible")) \
        .join(spark.read.parquet(f"{target}/dim_applicant").select("applicant_key", "applicant_id"), "applicant_key")
    totals = people.groupBy(*keys).agg(F.sum("n").alias("facts"), F.sum("eligible").alias("eligible"), F.countDistinct("applicant_id").alias("applicants"))
    return totals.join(ids, keys, "left").join(spark.read.parquet(f"{target}/dim_policy").select("policy_key", "policy_id"), "policy_key").select(
        "load_id", "policy_id", "facts", "eligible", "applicants", F.coalesce("fact_ids", F.lit(0)).cast("bigint").alias("fact_ids"))
