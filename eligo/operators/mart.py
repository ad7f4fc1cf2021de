"""Reporting star schema from the eligibility log: applicant, policy, rule and
date dimensions and the eligibility fact table.

Natural keys are resolved with equi-joins; the log is first reduced to one row
per distinct natural-key combination wherever only counts are needed, so
applicants checked very often do not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eligo.operators.keys import consecutive_keys, in_order, number_rows, repeated

PASSED = "Passed"

APPLICANT_COLUMNS = ["applicant_key", "applicant_id", "age", "gender", "annual_income",
                     "location_state", "employment_status"]
POLICY_COLUMNS = ["policy_key", "policy_id", "policy_name", "policy_type", "coverage_amount",
                  "base_premium"]
RULE_COLUMNS = ["rule_key", "rule_id", "rule_name", "rule_category", "rule_description"]
FACT_COLUMNS = ["fact_id", "applicant_key", "policy_key", "rule_key", "date_key", "is_eligible",
                "processing_time_ms", "risk_score", "rule_failure_count"]


def new_applicants(log: DataFrame, dim: DataFrame) -> DataFrame:
    """applicant_id, checks: log applicants no non-NULL dimension id holds."""
    per_id = log.filter(F.col("raw_app_id").isNotNull()).groupBy("raw_app_id") \
        .agg(F.count(F.lit(1)).alias("checks"))
    known = dim.filter(F.col("applicant_id").isNotNull()).select(F.col("applicant_id").alias("raw_app_id"))
    return per_id.join(known, "raw_app_id", "left_anti").select(
        F.col("raw_app_id").alias("applicant_id"), "checks")


def load_dim_applicant(log: DataFrame, dim: DataFrame) -> DataFrame:
    """The dimension unchanged plus unseen applicants with their least
    (age, income, state) and keys continuing after the largest key."""
    attrs = log.filter(F.col("raw_app_id").isNotNull()).groupBy("raw_app_id").agg(
        F.min(F.struct("app_age", "app_income", "app_state")).alias("a"))
    known = dim.filter(F.col("applicant_id").isNotNull()).select(F.col("applicant_id").alias("raw_app_id"))
    fresh = attrs.join(known, "raw_app_id", "left_anti")
    start = dim.agg(F.coalesce(F.max("applicant_key"), F.lit(0)) + 1).scalar()
    keyed = consecutive_keys(fresh, ["raw_app_id"], "applicant_key", start=start)
    added = keyed.select(
        "applicant_key", F.col("raw_app_id").alias("applicant_id"), F.col("a.app_age").alias("age"),
        F.lit(None).cast("string").alias("gender"), F.col("a.app_income").alias("annual_income"),
        F.col("a.app_state").alias("location_state"),
        F.lit(None).cast("string").alias("employment_status"))
    return dim.select(*APPLICANT_COLUMNS).unionByName(added)


def load_dim_policy(log: DataFrame) -> DataFrame:
    """One row per policy code with its least title, keys from 1 in code order."""
    policies = log.filter(F.col("policy_code").isNotNull()).groupBy("policy_code") \
        .agg(F.min("policy_title").alias("policy_name"))
    keyed = consecutive_keys(policies, ["policy_code"], "policy_key")
    return keyed.select(
        "policy_key", F.col("policy_code").alias("policy_id"), "policy_name",
        F.lit(None).cast("string").alias("policy_type"),
        F.lit(None).cast("decimal(15,2)").alias("coverage_amount"),
        F.lit(None).cast("decimal(10,2)").alias("base_premium"))


def load_dim_rules(log: DataFrame) -> DataFrame:
    """One row per distinct rule name, keys from 1 in code-point order."""
    rules = log.filter(F.col("rule_triggered").isNotNull()).select("rule_triggered").distinct()
    keyed = consecutive_keys(rules, ["rule_triggered"], "rule_key")
    return keyed.select(
        "rule_key", F.lit(None).cast("string").alias("rule_id"),
        F.col("rule_triggered").alias("rule_name"),
        F.lit(None).cast("string").alias("rule_category"),
        F.lit(None).cast("string").alias("rule_description"))


def date_key(day) -> F.Column:
    """A date as its yyyymmdd number."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def _span(days: DataFrame, day) -> DataFrame:
    return days.agg(F.min(day).alias("first"), F.max(day).alias("last"))


def _calendar(span: DataFrame) -> DataFrame:
    days = span.filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_key"), "full_date",
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.year("full_date").alias("calendar_year"),
        F.quarter("full_date").alias("quarter"))


def build_dim_date(log: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last check date."""
    return _calendar(_span(log, F.to_date("check_timestamp")))


def new_days(log: DataFrame, dates: DataFrame) -> DataFrame:
    """The days that ``dates`` lacks to cover the log as well without a gap."""
    both = _span(log, F.to_date("check_timestamp")).unionByName(_span(dates, F.col("full_date")))
    whole = _calendar(both.agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return whole.join(dates.select("date_key"), "date_key", "left_anti")


def _added(current: DataFrame, seen: DataFrame, natural: str, dim_id: str, key: str, attrs: dict) -> DataFrame:
    known = current.filter(F.col(dim_id).isNotNull()).select(F.col(dim_id).alias(natural))
    fresh = seen.join(known, natural, "left_anti")
    start = current.agg(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()
    values = {key: F.col(key), dim_id: F.col(natural).alias(dim_id)} | attrs
    return consecutive_keys(fresh, [natural], key, start=start).select(
        *[values.get(c, F.lit(None).cast(current.schema[c].dataType).alias(c)) for c in current.columns])


def new_members(log: DataFrame, name: str, dim: DataFrame) -> DataFrame:
    """The members of ``log`` that ``dim``, the dimension called ``name``, does not
    hold, keyed after its largest key in natural-key order."""
    if name == "dim_applicant":
        seen = log.filter(F.col("raw_app_id").isNotNull()).groupBy("raw_app_id").agg(
            F.min(F.struct("app_age", "app_income", "app_state")).alias("a"))
        return _added(dim, seen, "raw_app_id", "applicant_id", "applicant_key", {
            "age": F.col("a.app_age").alias("age"), "annual_income": F.col("a.app_income").alias("annual_income"),
            "location_state": F.col("a.app_state").alias("location_state")})
    if name == "dim_policy":
        seen = log.filter(F.col("policy_code").isNotNull()).groupBy("policy_code").agg(F.min("policy_title").alias("policy_name"))
        return _added(dim, seen, "policy_code", "policy_id", "policy_key", {"policy_name": F.col("policy_name")})
    seen = log.filter(F.col("rule_triggered").isNotNull()).select("rule_triggered").distinct()
    return _added(dim, seen, "rule_triggered", "rule_name", "rule_key", {})


def resolve(log: DataFrame, applicants: DataFrame, policies: DataFrame, rules: DataFrame) -> DataFrame:
    """Log rows with the three surrogate keys (inner matches; NULL never
    matches; an id held twice by a dimension multiplies the row)."""
    a = applicants.select(F.col("applicant_id").alias("raw_app_id"), "applicant_key")
    p = policies.select(F.col("policy_id").alias("policy_code"), "policy_key")
    r = rules.select(F.col("rule_name").alias("rule_triggered"), "rule_key")
    return log.join(p, "policy_code").join(r, "rule_triggered").join(a, "raw_app_id")


def fact_rows(log: DataFrame, applicants: DataFrame, policies: DataFrame, rules: DataFrame) -> DataFrame:
    """Fact rows without fact_id."""
    resolved = resolve(log, applicants, policies, rules)
    return resolved.select(
        "applicant_key", "policy_key", "rule_key",
        date_key(F.to_date("check_timestamp")).alias("date_key"),
        F.when(F.col("eligibility_status") == PASSED, 1).otherwise(0).alias("is_eligible"),
        F.col("processing_speed").alias("processing_time_ms"),
        F.lit(None).cast("decimal(5,2)").alias("risk_score"),
        F.lit(None).cast("int").alias("rule_failure_count"))


def number_facts(facts: DataFrame, start=1) -> DataFrame:
    """fact_id from ``start`` in ascending order of the other columns.

    Identical fact rows are first counted, put in order as one row and then
    repeated in place, so a heavily repeated row cannot skew the range partitions.
    """
    cols = [c for c in FACT_COLUMNS if c != "fact_id"]
    counted = facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return number_rows(repeated(in_order(counted, cols), "_n", "_copy").select(*cols), "fact_id", start).select(*FACT_COLUMNS)


def resolved_counts(log: DataFrame, applicants: DataFrame, policies: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """applicant_key, policy_key, rule_key, rows: resolved log rows per key triple."""
    per_natural = log.groupBy("raw_app_id", "policy_code", "rule_triggered").agg(
        F.count(F.lit(1)).alias("n"))
    resolved = resolve(per_natural, applicants, policies, rules)
    return resolved.groupBy("applicant_key", "policy_key", "rule_key").agg(F.sum("n").alias("rows"))


def unloaded(log: DataFrame, applicants: DataFrame, policies: DataFrame, rules: DataFrame) -> DataFrame:
    """reason, rows, passed: log rows that give no fact, by the first missing key."""
    per_natural = log.groupBy("raw_app_id", "policy_code", "rule_triggered").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("eligibility_status") == PASSED, 1)).alias("passed_n"))
    a = applicants.filter(F.col("applicant_id").isNotNull()).select(
        F.col("applicant_id").alias("raw_app_id")).distinct().withColumn("_a", F.lit(True))
    p = policies.filter(F.col("policy_id").isNotNull()).select(
        F.col("policy_id").alias("policy_code")).distinct().withColumn("_p", F.lit(True))
    r = rules.filter(F.col("rule_name").isNotNull()).select(
        F.col("rule_name").alias("rule_triggered")).distinct().withColumn("_r", F.lit(True))
    flagged = per_natural.join(a, "raw_app_id", "left").join(p, "policy_code", "left") \
        .join(r, "rule_triggered", "left")
    reason = (F.when(F.col("_a").isNull(), "no_applicant").when(F.col("_p").isNull(), "no_policy")
              .when(F.col("_r").isNull(), "no_rule"))
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .groupBy("reason").agg(F.sum("n").alias("rows"), F.sum("passed_n").alias("passed"))


def distinct_members(log: DataFrame) -> DataFrame:
    """Distinct applicant and policy tuples of the log with their row counts."""
    applicants = log.groupBy("raw_app_id", "app_age", "app_income", "app_state").agg(
        F.count(F.lit(1)).alias("n"))
    attrs = F.concat_ws("|", F.coalesce(F.col("app_age").cast("string"), F.lit("")),
                        F.coalesce(F.col("app_income").cast("decimal(15,2)").cast("string"), F.lit("")),
                        F.coalesce(F.col("app_state"), F.lit("")))
    a = applicants.select(F.lit("applicant").alias("kind"), F.col("raw_app_id").alias("member"),
                          attrs.alias("attrs"), "n")
    policies = log.groupBy("policy_code", "policy_title").agg(F.count(F.lit(1)).alias("n"))
    p = policies.select(F.lit("policy").alias("kind"), F.col("policy_code").alias("member"),
                        F.col("policy_title").alias("attrs"), "n")
    return a.unionByName(p)


def member_conflicts(log: DataFrame) -> DataFrame:
    """Applicants and policies with more than one distinct attribute tuple."""
    applicants = log.filter(F.col("raw_app_id").isNotNull()) \
        .groupBy("raw_app_id", "app_age", "app_income", "app_state").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("raw_app_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")) \
        .select(F.lit("applicant").alias("kind"), F.col("raw_app_id").alias("member"), "versions", "rows")
    policies = log.filter(F.col("policy_code").isNotNull()) \
        .groupBy("policy_code", "policy_title").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("policy_code").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")) \
        .select(F.lit("policy").alias("kind"), F.col("policy_code").alias("member"), "versions", "rows")
    return applicants.unionByName(policies).filter(F.col("versions") > 1)
