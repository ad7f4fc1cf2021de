"""Role-based masking of personal data.

Columns are tagged through their field metadata (``pii_tag``); a masking
pass swaps every tagged column for a constant for roles that may not see
personal data, keeping the tag on the output column.  Decision explanations
copy the customer's name, so they are masked as well.  Masking is applied
when tables are published per role; it is not access control on the base
files, which storage permissions must protect.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG_KEY = "pii_tag"
MASK = "***MASKED_PII***"
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "MANAGER")
ROLES = ("ACCOUNTADMIN", "MANAGER", "SALESPERSON", "DATA_USER")

# Tables each role may read.
VALIDATED_TABLES = ("customer_master_validated", "claims_history_validated", "region_mapping_validated",
                    "product_family_rules_validated", "kyc_records_validated", "watchlist_validated")
ROLE_TABLES = {
    "ACCOUNTADMIN": VALIDATED_TABLES + ("decision_output",),
    "MANAGER": VALIDATED_TABLES + ("decision_output",),
    "SALESPERSON": ("decision_output",),
    "DATA_USER": (),
}

# Shape of a decision explanation, keys in the order they are written.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("age", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("fraud_watchlist", T.BooleanType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("past_claims_count", T.LongType()),
    T.StructField("product_family", T.StringType()),
    T.StructField("region_risk", T.StringType()),
])


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach ``tags`` (column -> tag) as field metadata."""
    for column, tag in tags.items():
        meta = dict(df.schema[column].metadata)
        meta[TAG_KEY] = tag
        df = df.withMetadata(column, meta)
    return df


def tagged_columns(df: DataFrame) -> dict[str, str]:
    """Column -> tag of the tagged columns of ``df``."""
    return {f.name: f.metadata[TAG_KEY] for f in df.schema.fields if TAG_KEY in f.metadata}


def sees_personal_data(role: Column | str) -> Column:
    """Whether a role may see tagged personal data."""
    role_col = F.lit(role) if isinstance(role, str) else role
    return role_col.isin(*PRIVILEGED_ROLES)


def mask_tagged(df: DataFrame, role: Column | str, mask: str = MASK) -> DataFrame:
    """Every tagged column shown to ``role``: unchanged for privileged roles,
    else the constant ``mask`` (also where the value is NULL or '')."""
    tags = tagged_columns(df)
    allowed = sees_personal_data(role)
    out = []
    for field in df.schema.fields:
        if field.name in tags:
            out.append(F.when(allowed, F.col(field.name)).otherwise(F.lit(mask))
                       .alias(field.name, metadata=field.metadata))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def mask_for_roles(df: DataFrame, roles: Iterable[str] = ROLES, mask: str = MASK) -> DataFrame:
    """One copy of each row per role (``role`` column first), masked for that role."""
    with_role = df.select(F.explode(F.array(*[F.lit(r) for r in roles])).alias("role"), "*")
    return mask_tagged(with_role, F.col("role"), mask)


def masked_payload(details: Column, mask: str = MASK) -> Column:
    """A decision explanation with customer_name replaced by ``mask``."""
    parsed = F.from_json(details, PAYLOAD_SCHEMA)
    return F.to_json(parsed.withField("customer_name", F.lit(mask)))


def mask_decisions(decisions: DataFrame, role: str, mask: str = MASK) -> DataFrame:
    """Stored decisions as ``role`` sees them: names in explanations masked."""
    if role in PRIVILEGED_ROLES:
        return decisions
    return decisions.withColumn("decision_details", masked_payload(F.col("decision_details"), mask))
