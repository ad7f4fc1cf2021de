"""Declarative description of the six landed feeds.

One spec per feed drives landing (file-name pattern, format), cleaning (field
order, payload column), upserting (business key) and governance (column tags).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str  # "csv" or "json"
    fields: tuple[str, ...]
    key: str

    @property
    def table(self) -> str:
        """Name of the landed (bronze) table of this feed."""
        return f"{self.name}_raw"

    @property
    def validated(self) -> str:
        """Name of the validated (silver) table of this feed."""
        return f"{self.name}_validated"

    @property
    def payload(self) -> str:
        """Column holding the record as landed."""
        return "raw_data" if self.kind == "csv" else "json_payload"

    @property
    def extension(self) -> str:
        return "csv" if self.kind == "csv" else "json"

    @property
    def file_pattern(self) -> str:
        """Java regex a landed file's base name must match to belong to this feed."""
        return f"^{self.name}_.*\\.{self.extension}(\\.gz)?$"

    @property
    def header(self) -> str:
        return ",".join(self.fields)


CUSTOMER_MASTER = Feed(
    "customer_master",
    "csv",
    ("customer_id", "full_name", "gender", "dob", "mobile_number", "email",
     "region_risk", "city", "country"),
    "customer_id",
)
CLAIMS_HISTORY = Feed(
    "claims_history",
    "csv",
    ("claim_id", "customer_id", "claim_date", "claim_amount", "is_fraud", "product_family"),
    "claim_id",
)
REGION_MAPPING = Feed(
    "region_mapping",
    "csv",
    ("region_code", "city", "state", "country", "risk_flag"),
    "region_code",
)
PRODUCT_FAMILY_RULES = Feed(
    "product_family_rules",
    "csv",
    ("rule_id", "product_family", "max_active_policies", "min_age", "require_kyc_level",
     "sum_assured_threshold"),
    "rule_id",
)
KYC_RECORDS = Feed(
    "kyc_records",
    "json",
    ("customer_id", "kyc_level", "kyc_completed_on", "kyc_doc_type", "kyc_doc_masked"),
    "customer_id",
)
WATCHLIST = Feed(
    "watchlist",
    "json",
    ("customer_id", "on_watchlist", "watch_reason", "source", "loaded_at"),
    "customer_id",
)

FEEDS: tuple[Feed, ...] = (
    CUSTOMER_MASTER, CLAIMS_HISTORY, REGION_MAPPING, PRODUCT_FAMILY_RULES, KYC_RECORDS, WATCHLIST,
)
CSV_FEEDS = tuple(f for f in FEEDS if f.kind == "csv")
JSON_FEEDS = tuple(f for f in FEEDS if f.kind == "json")
BY_NAME = {f.name: f for f in FEEDS}

# Personal-data tags on the customer table: column -> tag.
PII_TAGS = {"full_name": "name", "mobile_number": "phone", "email": "email"}
