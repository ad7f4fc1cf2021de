"""Cleaning: landed records -> typed rows with a reject reason.

Every record that is not blank gives exactly one row (repeats kept), with its
file_name, ingestion_timestamp, ``record`` (the text as landed, used to break
ties between versions) and ``reject_reason`` (NULL when accepted).  Nothing is
trimmed or re-cased; only the listed checks reject a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo import feeds
from eligo.feeds import Feed
from eligo.functions import json as fjson
from eligo.functions import parse
from eligo.functions.text import field, is_blank, is_blank_key, strip_cr
from eligo.sources.documents import DOCUMENT

LINEAGE = ("file_name", "ingestion_timestamp")


def drop_blank(landed: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows whose record is neither NULL nor blank."""
    return landed.filter(~is_blank(F.col(feed.payload)))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _split(landed: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    line = strip_cr(F.col("raw_data"))
    return drop_blank(landed, feed).select(
        *[field(line, i + 1).alias(name) for i, name in enumerate(feed.fields)],
        *LINEAGE, *keep,
        F.col("raw_data").alias("record"),
    )


def clean_customers(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customer lines: nine text fields, dob as month/day/year, blank keys rejected."""
    feed = feeds.CUSTOMER_MASTER
    rows = _split(landed, feed, keep)
    return rows.select(
        *[parse.mdy_date(F.col("dob")).alias("dob") if c == "dob" else F.col(c) for c in feed.fields],
        *LINEAGE, *keep, "record",
        _first_reason((is_blank_key(F.col("customer_id")), "blank_key")).alias("reject_reason"),
    )


def clean_claims(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Claim lines: year-month-day date, whole amount, fraud flag; unreadable ones rejected."""
    feed = feeds.CLAIMS_HISTORY
    rows = _split(landed, feed, keep)
    amount = parse.whole_amount(F.col("claim_amount"))
    fraud = parse.flag(F.col("is_fraud"))
    reason = _first_reason(
        (is_blank_key(F.col("claim_id")), "blank_key"),
        (amount.isNull(), "bad_amount"),
        (fraud.isNull(), "bad_flag"),
    )
    return rows.select(
        "claim_id", "customer_id",
        parse.ymd_date(F.col("claim_date")).alias("claim_date"),
        amount.alias("claim_amount"),
        fraud.alias("is_fraud"),
        "product_family", *LINEAGE, *keep, "record",
        reason.alias("reject_reason"),
    ).select(
        "claim_id", "customer_id", "claim_date",
        F.when(F.col("reject_reason").isNull(), F.col("claim_amount")).alias("claim_amount"),
        F.when(F.col("reject_reason").isNull(), F.col("is_fraud")).alias("is_fraud"),
        "product_family", *LINEAGE, *keep, "record", "reject_reason",
    )


def clean_regions(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Region lines: five text fields, blank keys rejected."""
    feed = feeds.REGION_MAPPING
    rows = _split(landed, feed, keep)
    return rows.select(
        *feed.fields, *LINEAGE, *keep, "record",
        _first_reason((is_blank_key(F.col("region_code")), "blank_key")).alias("reject_reason"),
    )


def _optional_number(text: Column) -> tuple[Column, Column]:
    """(value, unreadable) for a number where blank means NULL."""
    value = parse.whole_number(text)
    unreadable = (F.trim(text) != "") & value.isNull()
    return value, unreadable


def clean_product_rules(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rule lines: tolerant min_age, strict policy count and threshold."""
    feed = feeds.PRODUCT_FAMILY_RULES
    rows = _split(landed, feed, keep)
    policies, bad_policies = _optional_number(F.col("max_active_policies"))
    threshold, bad_threshold = _optional_number(F.col("sum_assured_threshold"))
    reason = _first_reason(
        (is_blank_key(F.col("rule_id")), "blank_key"),
        (bad_policies | bad_threshold, "bad_number"),
    )
    return rows.select(
        "rule_id", "product_family",
        policies.alias("max_active_policies"),
        parse.whole_number(F.col("min_age")).alias("min_age"),
        "require_kyc_level",
        threshold.alias("sum_assured_threshold"),
        *LINEAGE, *keep, "record", reason.alias("reject_reason"),
    )


def _parse_documents(landed: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    """Records with their documents, which rows stored as documents bring along."""
    doc = F.col(DOCUMENT) if DOCUMENT in landed.columns else fjson.document(F.col("json_payload"))
    return landed.filter(F.col(feed.payload).isNotNull()).select(
        doc.alias("doc"),
        *LINEAGE, *keep,
        F.col("json_payload").alias("record"),
    )


def clean_kyc(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """KYC documents: five keys as text, completion date typed."""
    docs = _parse_documents(landed, feeds.KYC_RECORDS, keep)
    doc = F.col("doc")
    text = lambda key: fjson.text_value(doc, key, F.col("record"))
    customer = text("customer_id")
    reason = _first_reason((doc.isNull(), "malformed"), (is_blank_key(customer), "blank_key"))
    return docs.select(
        customer.alias("customer_id"),
        text("kyc_level").alias("kyc_level"),
        parse.ymd_date(text("kyc_completed_on")).alias("kyc_completed_on"),
        text("kyc_doc_type").alias("kyc_doc_type"),
        text("kyc_doc_masked").alias("kyc_doc_masked"),
        *LINEAGE, *keep, "record", reason.alias("reject_reason"),
    )


def clean_watchlist(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Watchlist documents: strict flag, instant load time, '' kept apart from absent."""
    docs = _parse_documents(landed, feeds.WATCHLIST, keep)
    doc = F.col("doc")
    text = lambda key: fjson.text_value(doc, key, F.col("record"))
    customer = text("customer_id")
    on_list, readable = fjson.flag_value(doc, "on_watchlist")
    reason = _first_reason(
        (doc.isNull(), "malformed"),
        (is_blank_key(customer), "blank_key"),
        (~readable, "bad_flag"),
    )
    return docs.select(
        customer.alias("customer_id"),
        F.when(readable, on_list).alias("on_watchlist"),
        text("watch_reason").alias("watch_reason"),
        text("source").alias("source"),
        parse.instant(text("loaded_at")).alias("loaded_at"),
        *LINEAGE, *keep, "record", reason.alias("reject_reason"),
    )


CLEANERS = {
    "customer_master": clean_customers,
    "claims_history": clean_claims,
    "region_mapping": clean_regions,
    "product_family_rules": clean_product_rules,
    "kyc_records": clean_kyc,
    "watchlist": clean_watchlist,
}


def clean(landed: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of ``feed`` with ``record`` and ``reject_reason``; ``keep``
    names extra landed columns to carry through.  Blank records are ignored."""
    return CLEANERS[feed.name](drop_blank(landed, feed), keep)


def public_columns(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows without the internal ``record`` column."""
    return cleaned.drop("record")
