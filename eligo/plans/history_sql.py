"""Reference SQL (DuckDB dialect) for the jobs that look back."""

from eligo.plans.reference_sql import WITH_SILVER


def _versions(table: str, facts: str) -> str:
    return f"""SELECT customer_id, ingestion_timestamp AS loaded_at, {facts} FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY file_name DESC, record DESC) AS rn
      FROM clean_{table} WHERE reject_reason IS NULL) WHERE rn = 1"""


WITH_VERSIONS = WITH_SILVER + f""",
c AS ({_versions('customer_master', 'dob, city')}), k AS ({_versions('kyc_records', 'kyc_level')}),
w AS ({_versions('watchlist', 'on_watchlist')})"""

CUSTOMER_PROFILE_HISTORY = WITH_VERSIONS + """,
moments AS (SELECT customer_id, loaded_at FROM c UNION SELECT customer_id, loaded_at FROM k UNION SELECT customer_id, loaded_at FROM w),
states AS (
  SELECT m.customer_id, m.loaded_at, c.dob, c.city, k.kyc_level, w.on_watchlist
  FROM moments m ASOF JOIN c ON m.customer_id = c.customer_id AND m.loaded_at >= c.loaded_at
  ASOF LEFT JOIN k ON m.customer_id = k.customer_id AND m.loaded_at >= k.loaded_at
  ASOF LEFT JOIN w ON m.customer_id = w.customer_id AND m.loaded_at >= w.loaded_at),
marked AS (
  SELECT *, row_number() OVER own = 1 OR (dob, city, kyc_level, on_watchlist) IS DISTINCT FROM
    (lag(dob) OVER own, lag(city) OVER own, lag(kyc_level) OVER own, lag(on_watchlist) OVER own) AS starts
  FROM states WINDOW own AS (PARTITION BY customer_id ORDER BY loaded_at))
SELECT customer_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
       dob, city, kyc_level, on_watchlist FROM marked WHERE starts
"""

CLAIM_FEATURES_AS_KNOWN = WITH_VERSIONS + """,
filed AS (
  SELECT claim_id, ingestion_timestamp AS filed_at, customer_id, claim_date, claim_amount, product_family FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp, file_name DESC, record DESC) AS rn
    FROM clean_claims_history WHERE reject_reason IS NULL) WHERE rn = 1),
facts AS (
  SELECT f.*, c.dob, c.city, k.kyc_level, w.on_watchlist
  FROM filed f ASOF LEFT JOIN c ON f.customer_id = c.customer_id AND f.filed_at >= c.loaded_at
  ASOF LEFT JOIN k ON f.customer_id = k.customer_id AND f.filed_at >= k.loaded_at
  ASOF LEFT JOIN w ON f.customer_id = w.customer_id AND f.filed_at >= w.loaded_at),
runs AS (SELECT customer_id, filed_at, count(*) AS n, sum(claim_amount) AS amount FROM filed
         WHERE trim(customer_id) <> '' GROUP BY ALL),
earlier AS (
  SELECT customer_id, filed_at, sum(n) OVER past AS n, sum(amount) OVER past AS amount FROM runs
  WINDOW past AS (PARTITION BY customer_id ORDER BY filed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT claim_id, filed_at, customer_id, claim_date, claim_amount, product_family, dob, city, kyc_level, on_watchlist,
       CAST(coalesce(e.n, 0) AS BIGINT) AS earlier_claims, CAST(coalesce(e.amount, 0) AS DECIMAL(38,0)) AS earlier_amount, s.is_fraud
FROM facts LEFT JOIN earlier e USING (customer_id, filed_at) LEFT JOIN (SELECT claim_id, is_fraud FROM silver_claims_history) s USING (claim_id)
"""
