"""Incremental star-schema load from a stream of eligibility-log rows.

Each micro-batch is one load: it appends the dimension members it sees for the
first time, then writes its facts under ``load_id=<batch id>``.  A replayed batch
finds its members stored and rewrites exactly its own facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eligo.plans import mart_loads
from eligo.sources import fs

LOG_SCHEMA = T.StructType([
    T.StructField("raw_app_id", T.StringType()),
    T.StructField("app_age", T.IntegerType()),
    T.StructField("app_income", T.DecimalType(15, 2)),
    T.StructField("app_state", T.StringType()),
    T.StructField("policy_code", T.StringType()),
    T.StructField("policy_title", T.StringType()),
    T.StructField("rule_triggered", T.StringType()),
    T.StructField("check_timestamp", T.TimestampNTZType()),
    T.StructField("eligibility_status", T.StringType()),
    T.StructField("processing_speed", T.IntegerType()),
])


def apply_batch(batch: DataFrame, batch_id: int, root: str, seed_applicants: DataFrame) -> None:
    log = batch.persist()
    try:
        mart_loads.write_load(log, seed_applicants, root, f"{batch_id:012d}")
    finally:
        log.unpersist()


def run(spark: SparkSession, log_path: str, root: str, checkpoint: str, seed_applicants: DataFrame,
        max_files: int = 1) -> None:
    """Process the log files available now, ``max_files`` per micro-batch."""
    query = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files)
             .parquet(log_path).writeStream
             .foreachBatch(lambda df, bid: apply_batch(df, bid, root, seed_applicants))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def facts_by_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded fact with its dimension keys replaced by natural keys."""
    facts = spark.read.parquet(f"{root}/fact_eligibility_results")
    a = spark.read.parquet(f"{root}/dim_applicant").select("applicant_key", "applicant_id")
    p = spark.read.parquet(f"{root}/dim_policy").select("policy_key", "policy_id")
    r = spark.read.parquet(f"{root}/dim_rules").select("rule_key", "rule_name")
    return facts.join(a, "applicant_key").join(p, "policy_key").join(r, "rule_key").select(
        "applicant_id", "policy_id", "rule_name", "date_key", "is_eligible", "processing_time_ms")


def loaded(spark: SparkSession, root: str) -> bool:
    return fs.exists(spark, f"{root}/fact_eligibility_results")
