"""Star-schema jobs over a data folder holding ``eligibility_log`` and
``applicant_dim_loaded`` (the applicant dimension of an earlier load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eligo.operators import mart
from eligo.operators.keys import consecutive_keys
from eligo.plans import mart_loads
from eligo.session import run_folder
from eligo.sources.tables import read_table

LOG = "eligibility_log"
LOADED_APPLICANTS = "applicant_dim_loaded"
# Relative rank error allowed for approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG)


def _dims(spark: SparkSession, folder: str):
    """The log and its dimensions.  Policies and rules are written first: Spark then
    knows their size before it plans a join, and does not shuffle the log for small ones."""
    log = _log(spark, folder)
    applicants = mart.load_dim_applicant(log, read_table(spark, folder, LOADED_APPLICANTS))
    work = run_folder(spark, "dimensions")
    mart.load_dim_policy(log).write.parquet(f"{work}/policies")
    mart.load_dim_rules(log).write.parquet(f"{work}/rules")
    return log, applicants, spark.read.parquet(f"{work}/policies"), spark.read.parquet(f"{work}/rules")


def load_dim_applicant(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded applicant dimension plus applicants first seen in the log."""
    return mart.load_dim_applicant(_log(spark, folder), read_table(spark, folder, LOADED_APPLICANTS))


def load_dim_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The policy dimension from the log's distinct policy codes."""
    return mart.load_dim_policy(_log(spark, folder))


def load_dim_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule dimension from the log's distinct rule names."""
    return mart.load_dim_rules(_log(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day from the first to the last check in the log."""
    return mart.build_dim_date(_log(spark, folder))


def load_fact_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """One eligibility fact per log row and matching dimension rows, numbered."""
    log, applicants, policies, rules = _dims(spark, folder)
    return mart.number_facts(mart.fact_rows(log, applicants, policies, rules))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive keys from 1 for the distinct non-NULL applicant ids, in id order."""
    ids = _log(spark, folder).filter(F.col("raw_app_id").isNotNull()).select("raw_app_id").distinct()
    return consecutive_keys(ids, ["raw_app_id"], "surrogate_key")


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Log applicants the loaded dimension does not hold, with their checks."""
    return mart.new_applicants(_log(spark, folder), read_table(spark, folder, LOADED_APPLICANTS))


def resolve_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved log rows per (applicant, policy, rule) surrogate key triple."""
    log, applicants, policies, rules = _dims(spark, folder)
    return mart.resolved_counts(log, applicants, policies, rules)


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct applicant attribute tuples and policy tuples of the log, with counts."""
    return mart.distinct_members(_log(spark, folder))


def dimension_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and policies whose attributes disagree across log rows."""
    return mart.member_conflicts(_log(spark, folder))


def unloaded_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows that give no fact, by the first missing dimension."""
    log, applicants, policies, rules = _dims(spark, folder)
    return mart.unloaded(log, applicants, policies, rules)


def eligibility_rate_by_policy_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly pass rate of eligibility checks per policy."""
    log, applicants, policies, rules = _dims(spark, folder)
    facts = mart.fact_rows(log, applicants, policies, rules)
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    per = facts.groupBy("policy_key", month.alias("month")).agg(
        F.count(F.lit(1)).alias("checks"), F.sum("is_eligible").cast("bigint").alias("passed"))
    return per.join(policies.select("policy_key", "policy_id"), "policy_key").select(
        "policy_id", "month", "checks", "passed", (F.col("passed") / F.col("checks")).alias("pass_rate"))


def eligibility_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rate of checks per applicant state and quarter, with distinct applicants."""
    log, applicants, policies, rules = _dims(spark, folder)
    facts = mart.fact_rows(log, applicants, policies, rules)
    # Reduce facts to (applicant, day) before joining attributes, so a very
    # active applicant is one row per day.
    per_day = facts.groupBy("applicant_key", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_eligible").alias("passed_n"))
    days = mart.build_dim_date(log).select("date_key", "calendar_year", "quarter")
    joined = per_day.join(applicants.select("applicant_key", "location_state"), "applicant_key") \
        .join(days, "date_key")
    return joined.groupBy("location_state", "calendar_year", "quarter").agg(
        F.sum("n").alias("checks"), F.sum("passed_n").cast("bigint").alias("passed"),
        F.countDistinct("applicant_key").alias("applicants"),
    ).select("location_state", "calendar_year", "quarter", "checks", "passed",
             (F.col("passed") / F.col("checks")).alias("pass_rate"), "applicants")


def processing_time_percentiles_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of processing time per rule
    (values that occur in the group; rank error at most 1/accuracy)."""
    rows = _log(spark, folder).filter(F.col("rule_triggered").isNotNull()
                                      & F.col("processing_speed").isNotNull())
    q = F.percentile_approx("processing_speed", [0.5, 0.95], PERCENTILE_ACCURACY)
    return rows.groupBy("rule_triggered").agg(F.count(F.lit(1)).alias("checks"), q.alias("q")) \
        .select("rule_triggered", "checks", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p95"))


def approx_distinct_applicants_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per day and a HyperLogLog++ estimate of distinct applicants."""
    rows = _log(spark, folder).filter(F.col("check_timestamp").isNotNull())
    return rows.groupBy(F.to_date("check_timestamp").alias("check_date")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.approx_count_distinct("raw_app_id", DISTINCT_RSD).cast("double").alias("applicants_est"))


def rule_trigger_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per policy, the k rules most often behind checks that did not pass."""
    failed = _log(spark, folder).filter(
        F.col("policy_code").isNotNull() & F.col("rule_triggered").isNotNull()
        & ~F.coalesce(F.col("eligibility_status") == mart.PASSED, F.lit(False)))
    counts = failed.groupBy("policy_code", "rule_triggered").agg(F.count(F.lit(1)).alias("failures"))
    rank = F.row_number().over(Window.partitionBy("policy_code")
                               .orderBy(F.col("failures").desc(), F.col("rule_triggered").asc()))
    return counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k) \
        .select("policy_code", "rank", "rule_triggered", "failures")


def load_star_schema(spark: SparkSession, folder: str, target: str | None = None,
                     load_id: str = "initial") -> DataFrame:
    """Load the star schema and report rows and largest key per table."""
    target = target or run_folder(spark, "star-schema")
    paths = mart_loads.write_load(_log(spark, folder), read_table(spark, folder, LOADED_APPLICANTS), target, load_id)
    keys = {"dim_applicant": "applicant_key", "dim_policy": "policy_key", "dim_rules": "rule_key",
            "dim_date": "date_key", "fact_eligibility_results": "fact_id"}
    stats = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"),
                                          F.max(keys[name]).cast("bigint").alias("max_key"))
             .select(F.lit(name).alias("table_name"), "rows", "max_key")
             for name, path in paths.items()]
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def star_schema_monthly_loads(spark: SparkSession, folder: str, target: str | None = None, again: str = "2025-03") -> DataFrame:
    """Load the star schema month by month, repeat the load ``again``, and report the facts of every load and policy."""
    target = target or run_folder(spark, "monthly-star-schema")
    log, seed = _log(spark, folder), read_table(spark, folder, LOADED_APPLICANTS)
    loads = mart_loads.monthly(log)
    for load_id, rows in [*loads.items(), *((i, r) for i, r in loads.items() if i == again)]:
        mart_loads.write_load(rows, seed, target, load_id)
    return mart_loads.loaded_facts(spark, target)
