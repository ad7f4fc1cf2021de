"""Leads on fraud rings from claims that changed hands, with the reference SQL (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.operators import transfers
from eligo.plans.reference_sql import WITH_SILVER
from eligo.plans.silver import cleaned, validated


def claim_transfer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers tied together by claims filed under one and later moved to another."""
    claims = cleaned(spark, folder, feeds.CLAIMS_HISTORY).where("reject_reason IS NULL")
    return transfers.transfer_groups(claims, validated(spark, folder, feeds.WATCHLIST))


CLAIM_TRANSFER_GROUPS = WITH_SILVER.replace("WITH ", "WITH RECURSIVE ", 1) + """,
named AS (SELECT DISTINCT claim_id, customer_id FROM clean_claims_history WHERE reject_reason IS NULL AND trim(customer_id) <> ''),
pairs AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
          FROM named a JOIN named b ON a.claim_id = b.claim_id AND a.customer_id <> b.customer_id),
reached AS (SELECT one, one AS other FROM pairs UNION SELECT r.one, p.other FROM reached r JOIN pairs p ON r.other = p.one),
grouped AS (
  SELECT one AS customer_id, min(other) AS group_id, count(*) AS group_customers,
         count(*) FILTER (WHERE w.on_watchlist) AS group_flagged
  FROM reached r LEFT JOIN silver_watchlist w ON w.customer_id = r.other GROUP BY one)
SELECT g.customer_id, g.group_id, (SELECT count(*) FROM pairs p WHERE p.one = g.customer_id) AS linked,
       (SELECT count(*) FROM named n WHERE n.customer_id = g.customer_id
        AND n.claim_id IN (SELECT claim_id FROM named GROUP BY claim_id HAVING count(*) > 1)) AS shared_claims,
       g.group_customers, g.group_flagged
FROM grouped g
"""
