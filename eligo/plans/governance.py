"""Governance jobs: masked views per role and per-role published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo import feeds
from eligo.operators import decisions as dec_ops
from eligo.operators import governance as gov
from eligo.plans import decisions as dec_jobs
from eligo.plans.silver import validated
from eligo.session import run_folder

PREVIEW_ROWS = 5


def tagged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Validated customers with their personal-data columns tagged."""
    return gov.tag_columns(validated(spark, folder, feeds.CUSTOMER_MASTER), feeds.PII_TAGS)


def mask_tagged_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Validated customers as each role sees them."""
    customers = tagged_customers(spark, folder).drop("file_name", "validated_timestamp")
    return gov.mask_for_roles(customers)


def mask_decision_payload(spark: SparkSession, folder: str, role: str = "SALESPERSON") -> DataFrame:
    """Decisions as ``role`` sees them.  The name is masked in the profile
    before the explanation is written, which gives the same rows as masking
    stored explanations without parsing every one of them."""
    tables = {f.name: validated(spark, folder, f) for f in feeds.FEEDS}
    profiles = dec_jobs.profiles_from(tables, dec_jobs.AS_OF)
    if role not in gov.PRIVILEGED_ROLES:
        profiles = profiles.withColumn("customer_name", F.lit(gov.MASK))
    return dec_ops.decisions(profiles, tables["product_family_rules"])


def preview_table(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` decisions a salesperson sees, by (customer_id, product_family)."""
    published = gov.mask_decisions(dec_jobs.eligibility_decisions(spark, folder), "SALESPERSON")
    return published.orderBy("customer_id", "product_family").limit(n) \
        .select("customer_id", "decision_status")


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = {f.validated: validated(spark, folder, f) for f in feeds.FEEDS}
    tables["customer_master_validated"] = tagged_customers(spark, folder)
    return tables


def _for_role(name: str, table: DataFrame, role: str) -> tuple[DataFrame, Column]:
    """(published copy, whether masking changed a value)."""
    if role in gov.PRIVILEGED_ROLES:
        return table, F.lit(False)
    if name == "decision_output":
        masked = gov.mask_decisions(table, role)
        changed = F.col("decision_details") != gov.masked_payload(F.col("decision_details"))
    else:
        masked = gov.mask_tagged(table, role)
        changed = F.lit(False)
        for c in gov.tagged_columns(table):
            changed = changed | F.col(c).isNull() | (F.col(c) != F.lit(gov.MASK))
    return masked, table.agg(F.coalesce(F.max(changed.cast("int")), F.lit(0)) == 1).scalar()


def publish_tables(spark: SparkSession, folder: str, target: str) -> list[tuple[str, str, str, Column]]:
    """Write under ``target/<role>/<table>`` exactly the tables each role may
    read, already masked; nothing is written for a role with no tables."""
    sources = _sources(spark, folder)
    written = []
    # Each source is computed once: the first unmasked copy written serves as
    # the source of every later role's copy, and the decisions are made from such copies.
    materialized: dict[str, DataFrame] = {}
    for role, names in gov.ROLE_TABLES.items():
        for name in names:
            if name == "decision_output" and name not in materialized:
                stored = {f.name: materialized.get(f.validated, sources[f.validated]) for f in feeds.FEEDS}
                sources[name] = dec_jobs.decisions_from(stored, dec_jobs.AS_OF)
            source = materialized.get(name, sources[name])
            copy, flag = _for_role(name, source, role)
            path = f"{target}/{role}/{name}"
            copy.write.mode("overwrite").parquet(path)
            if name not in materialized and role in gov.PRIVILEGED_ROLES:
                materialized[name] = spark.read.parquet(path)
            written.append((role, name, path, flag))
    return written


def publish_for_role(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish per-role tables; one row per role and table with its row count
    and whether the published copy differs from the source."""
    target = target or run_folder(spark, "published")
    rows = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(role).alias("role"), F.lit(name).alias("table_name"), "rows",
                flag.alias("masked"))
        for role, name, path, flag in publish_tables(spark, folder, target)
    ]
    return reduce(DataFrame.unionByName, rows)
