"""How decisions would move if the cascade's rules or its inputs changed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.functions.age import months_age
from eligo.operators import decisions as dec

PROFILE = ("fraud_watchlist", "age", "region_risk", "kyc_status", "past_claims_count")


@dataclass(frozen=True)
class Change:
    """A proposed change; everything not named stays as it is."""

    critical: bool = False       # region risk CRITICAL refers too
    trimmed: bool = False        # risks and KYC levels lose their outer spaces first
    full_kyc: bool = False       # any KYC level but FULL refers
    recent_claims: bool = False  # only claims of the recent period count


SCENARIOS = {
    "critical": Change(critical=True),
    "trimmed": Change(trimmed=True),
    "full_kyc": Change(full_kyc=True),
    "recent_claims": Change(recent_claims=True),
    "all": Change(True, True, True, True),
}


def profiles_with_alternatives(tables: dict[str, DataFrame], as_of: dt.date | str, first_day: str, last_day: str) -> DataFrame:
    """How many customers share each combination of what the rules look at: the
    profile's values, and those it would have with trimmed texts or with claims
    of ``first_day`` to ``last_day`` alone."""
    regions = tables["region_mapping"].select("city", "risk_flag")
    risks = dec.city_risk(regions).join(
        dec.city_risk(regions.withColumn("risk_flag", F.trim("risk_flag"))).withColumnRenamed("city_risk", "trimmed_risk"), "city")
    recent = F.col("claim_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    claims = tables["claims_history"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count(F.when(recent, 1)).alias("recent"))
    joined = tables["customer_master"].select("customer_id", "dob", "city") \
        .join(tables["kyc_records"].select("customer_id", "kyc_level"), "customer_id", "left") \
        .join(tables["watchlist"].select("customer_id", "on_watchlist"), "customer_id", "left") \
        .join(claims, "customer_id", "left").join(risks, "city", "left")
    enough = lambda count: F.least(F.coalesce(F.col(count), F.lit(0)), F.lit(dec.REFER_CLAIMS_AT))  # more make no difference
    return joined.groupBy(
        F.coalesce("on_watchlist", F.lit(False)).alias("fraud_watchlist"),
        F.when(months_age(F.col("dob"), as_of) < dec.ADULT_AGE, dec.ADULT_AGE - 1).alias("age"),
        F.coalesce("city_risk", F.lit(dec.DEFAULT_RISK)).alias("region_risk"),
        F.coalesce("trimmed_risk", F.lit(dec.DEFAULT_RISK)).alias("trimmed_risk"),
        F.coalesce("kyc_level", F.lit(dec.DEFAULT_KYC)).alias("kyc_status"),
        enough("claims").alias("past_claims_count"), enough("recent").alias("recent_claims_count"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def _status(change: Change) -> tuple[dict[str, Column], Column]:
    """The profile columns to replace under a change, and the status that follows."""
    replaced = {}
    if change.trimmed:
        replaced |= {"region_risk": F.col("trimmed_risk"), "kyc_status": F.trim("kyc_status")}
    if change.recent_claims:
        replaced["past_claims_count"] = F.col("recent_claims_count")
    risks = (*dec.REFER_RISKS, "CRITICAL") if change.critical else dec.REFER_RISKS
    return replaced, dec.status_of(dec.branch(risks, change.full_kyc))


def moves(profiles: DataFrame, scenarios: dict[str, Change] = SCENARIOS) -> DataFrame:
    """scenario, old_status, new_status, customers: every scenario over the same few profile combinations."""
    out = None
    now = profiles.withColumn("old_status", _status(Change())[1])
    for name, change in scenarios.items():
        replaced, status = _status(change)
        moved = now.withColumns(replaced).select(F.lit(name).alias("scenario"), "old_status", status.alias("new_status"), "customers")
        out = moved if out is None else out.unionByName(moved)
    return out.groupBy("scenario", "old_status", "new_status").agg(F.sum("customers").alias("customers"))


def risk_drift(landed_regions: DataFrame, customers: DataFrame, old: Column, new: Column) -> DataFrame:
    """Cities whose chosen risk differs between two states of the region table.

    ``landed_regions`` are accepted region rows; ``old`` and ``new`` say which of
    them each state is built from.  One aggregation per region code gives both
    states."""
    version = F.struct("ingestion_timestamp", "file_name", "record")
    value = F.struct("city", "risk_flag")
    accepted = F.col("reject_reason").isNull()
    codes = landed_regions.groupBy("region_code").agg(
        F.max_by(value, F.when(accepted & old, version)).alias("old"), F.max_by(value, F.when(accepted & new, version)).alias("new"))
    entry = lambda which: F.struct(F.col(f"{which}.city").alias("city"), F.lit(which).alias("state"), F.col(f"{which}.risk_flag").alias("risk"))
    entries = codes.withColumn("differs", ~F.col("old").eqNullSafe(F.col("new"))) \
        .select("region_code", "differs", F.explode(F.array(entry("old"), entry("new"))).alias("e")) \
        .filter(F.col("e.city").isNotNull())
    risk = F.struct(dec.risk_rank(F.col("e.risk")).alias("rank"), F.col("e.risk").alias("risk"))
    cities = entries.groupBy(F.col("e.city").alias("city")).agg(
        F.max(F.when(F.col("e.state") == "old", risk)).getField("risk").alias("old_risk"),
        F.max(F.when(F.col("e.state") == "new", risk)).getField("risk").alias("new_risk"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("differs"), F.col("region_code")))), ",").alias("rerated_codes"),
    ).filter(~F.col("old_risk").eqNullSafe(F.col("new_risk")))
    living = customers.groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
    return cities.join(living, "city", "left").withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint"))


def reason_codes(profiles: DataFrame) -> DataFrame:
    """customer_id, decision_status, and the numbers of all cascade rules that hold."""
    held = F.array_compact(F.array(*[F.when(rule, F.lit(str(i))) for i, rule in enumerate(dec.conditions(), 1)]))
    return dec.evaluate(profiles).withColumn("held", held).select(
        "customer_id", "decision_status", F.array_join("held", ",").alias("reasons"), F.size("held").alias("reason_count"))


def recovery(log: DataFrame, passed: str) -> DataFrame:
    """Per rule: applicants' first stops on a policy, how many passed it later, and the mean days until then.

    A stop is found by aggregation alone.  Passing checks then meet the one stop
    of their applicant and policy; the grouping after that join has a key of its
    own, so that Spark may split a very active applicant's checks over several tasks."""
    checks = log.filter((F.trim("raw_app_id") != "") & F.col("policy_code").isNotNull() & F.col("check_timestamp").isNotNull()) \
        .select("raw_app_id", "policy_code", F.col("check_timestamp").alias("at"), "rule_triggered",
                F.coalesce(F.col("eligibility_status") == passed, F.lit(False)).alias("passes"))
    keys = ["raw_app_id", "policy_code"]
    stops = checks.filter(~F.col("passes")).groupBy(*keys).agg(F.min(F.struct("at", "rule_triggered")).alias("stop"))
    later = checks.filter("passes").select(*keys, "at").join(stops, keys).filter(F.col("at") > F.col("stop.at")) \
        .groupBy(F.struct(*keys).alias("pair")).agg(F.min("at").alias("passed_at"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("stop.at"), F.col("passed_at")) / 1e6
    return stops.withColumn("pair", F.struct(*keys)).join(later, "pair", "left") \
        .groupBy(F.col("stop.rule_triggered").alias("rule_triggered")).agg(
            F.count(F.lit(1)).alias("stopped"), F.count("passed_at").alias("recovered"), F.avg(seconds / 86400).alias("avg_days"))
