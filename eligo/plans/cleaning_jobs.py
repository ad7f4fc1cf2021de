"""Cleaning jobs over a data folder: each landed feed split and typed, one row
per non-blank record, with the reason a record would be rejected; and the
validated tables rebuilt from the whole landed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.operators import cleaning
from eligo.operators.cleaning import public_columns
from eligo.plans.silver import cleaned, validated
from eligo.sources.tables import read_feed


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines split into nine fields, birth date typed, blank keys marked."""
    return public_columns(cleaned(spark, folder, feeds.CUSTOMER_MASTER))


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines typed: tolerant date, strict amount and fraud flag, with reasons."""
    return public_columns(cleaned(spark, folder, feeds.CLAIMS_HISTORY))


def clean_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Region lines split into five text fields, blank keys marked."""
    return public_columns(cleaned(spark, folder, feeds.REGION_MAPPING))


def clean_product_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Product rule lines with tolerant age and strict thresholds, with reasons."""
    return public_columns(cleaned(spark, folder, feeds.PRODUCT_FAMILY_RULES))


def clean_kyc(spark: SparkSession, folder: str) -> DataFrame:
    """KYC documents flattened to five columns; malformed and blank-key records marked."""
    return public_columns(cleaning.clean_kyc(read_feed(spark, folder, feeds.KYC_RECORDS)))


def clean_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist documents flattened with a strict flag and a tolerant load time."""
    return public_columns(cleaning.clean_watchlist(read_feed(spark, folder, feeds.WATCHLIST)))


def validated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The validated customer table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.CUSTOMER_MASTER)


def validated_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The validated claims table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.CLAIMS_HISTORY)


def validated_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The validated region table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.REGION_MAPPING)


def validated_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The validated product rule table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.PRODUCT_FAMILY_RULES)


def validated_kyc(spark: SparkSession, folder: str) -> DataFrame:
    """The validated KYC table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.KYC_RECORDS)


def validated_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """The validated watchlist table rebuilt from all landed rows."""
    return validated(spark, folder, feeds.WATCHLIST)
