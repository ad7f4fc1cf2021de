"""Reference SQL (DuckDB dialect) stating what the cleaning, validated-table
and decision jobs return, over views named like the landed tables.  Tests run
it next to the Spark jobs and compare results; it is written independently
of the Spark plans (window functions instead of aggregation by version, etc.).
"""

from __future__ import annotations

from eligo import feeds

_CSV_LINES = r"""
    SELECT raw_data AS record, file_name, ingestion_timestamp,
           regexp_replace(raw_data, '\r$', '') AS line
    FROM {table}
    WHERE raw_data IS NOT NULL AND NOT regexp_matches(raw_data, '^ *\r?$')
"""


def _f(n: int) -> str:
    return f"split_part(line, ',', {n})"


_YMD = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') " \
       "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
_MDY = "CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') " \
       "THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
_AMOUNT = r"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\.[0-9]+)?') " \
          r"THEN CAST(round(round(try_cast(trim({x}) AS DECIMAL(38,10)), 2), 0) AS DECIMAL(38,0)) END"
_FLAG = ("CASE WHEN lower(trim({x})) IN ('1','t','true','y','yes') THEN true "
         "WHEN lower(trim({x})) IN ('0','f','false','n','no') THEN false END")
_NUMBER = (r"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
           r"THEN CAST(round(try_cast(trim({x}) AS DOUBLE)) AS DECIMAL(38,0)) END")

CLEAN_CUSTOMERS_CTE = f"""
    SELECT {_f(1)} AS customer_id, {_f(2)} AS full_name, {_f(3)} AS gender,
           {_MDY.format(x=_f(4))} AS dob, {_f(5)} AS mobile_number, {_f(6)} AS email,
           {_f(7)} AS region_risk, {_f(8)} AS city, {_f(9)} AS country,
           file_name, ingestion_timestamp, record,
           CASE WHEN trim({_f(1)}) = '' THEN 'blank_key' END AS reject_reason
    FROM ({_CSV_LINES.format(table='customer_master_raw')})
"""

CLEAN_CLAIMS_CTE = f"""
    SELECT claim_id, customer_id, claim_date,
           CASE WHEN reject_reason IS NULL THEN claim_amount END AS claim_amount,
           CASE WHEN reject_reason IS NULL THEN is_fraud END AS is_fraud,
           product_family, file_name, ingestion_timestamp, record, reject_reason
    FROM (
      SELECT {_f(1)} AS claim_id, {_f(2)} AS customer_id, {_YMD.format(x=_f(3))} AS claim_date,
             {_AMOUNT.format(x=_f(4))} AS claim_amount, {_FLAG.format(x=_f(5))} AS is_fraud,
             {_f(6)} AS product_family, file_name, ingestion_timestamp, record,
             CASE WHEN trim({_f(1)}) = '' THEN 'blank_key'
                  WHEN {_AMOUNT.format(x=_f(4))} IS NULL THEN 'bad_amount'
                  WHEN {_FLAG.format(x=_f(5))} IS NULL THEN 'bad_flag' END AS reject_reason
      FROM ({_CSV_LINES.format(table='claims_history_raw')}))
"""

CLEAN_REGIONS_CTE = f"""
    SELECT {_f(1)} AS region_code, {_f(2)} AS city, {_f(3)} AS state, {_f(4)} AS country,
           {_f(5)} AS risk_flag, file_name, ingestion_timestamp, record,
           CASE WHEN trim({_f(1)}) = '' THEN 'blank_key' END AS reject_reason
    FROM ({_CSV_LINES.format(table='region_mapping_raw')})
"""

CLEAN_PRODUCT_RULES_CTE = f"""
    SELECT {_f(1)} AS rule_id, {_f(2)} AS product_family,
           {_NUMBER.format(x=_f(3))} AS max_active_policies, {_NUMBER.format(x=_f(4))} AS min_age,
           {_f(5)} AS require_kyc_level, {_NUMBER.format(x=_f(6))} AS sum_assured_threshold,
           file_name, ingestion_timestamp, record,
           CASE WHEN trim({_f(1)}) = '' THEN 'blank_key'
                WHEN (trim({_f(3)}) <> '' AND {_NUMBER.format(x=_f(3))} IS NULL)
                  OR (trim({_f(6)}) <> '' AND {_NUMBER.format(x=_f(6))} IS NULL) THEN 'bad_number'
           END AS reject_reason
    FROM ({_CSV_LINES.format(table='product_family_rules_raw')})
"""

_JSON_DOCS = r"""
    SELECT json_payload AS record, file_name, ingestion_timestamp,
           CASE WHEN json_valid(json_payload) THEN
             json_type(json_payload) = 'OBJECT'
             AND len(json_keys(json_payload)) = len(list_distinct(json_keys(json_payload)))
           ELSE false END AS ok
    FROM {table}
    WHERE json_payload IS NOT NULL AND NOT regexp_matches(json_payload, '^ *\r?$')
"""


def _j(key: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string(record, '$.\"{key}\"') END"


CLEAN_KYC_CTE = f"""
    SELECT {_j('customer_id')} AS customer_id, {_j('kyc_level')} AS kyc_level,
           {_YMD.format(x=_j('kyc_completed_on'))} AS kyc_completed_on,
           {_j('kyc_doc_type')} AS kyc_doc_type, {_j('kyc_doc_masked')} AS kyc_doc_masked,
           file_name, ingestion_timestamp, record,
           CASE WHEN NOT ok THEN 'malformed'
                WHEN {_j('customer_id')} IS NULL OR trim({_j('customer_id')}) = '' THEN 'blank_key'
           END AS reject_reason
    FROM ({_JSON_DOCS.format(table='kyc_records_raw')})
"""

_WTYPE = "(CASE WHEN ok THEN json_type(record, '$.\"on_watchlist\"') END)"
_WFLAG = (f"CASE WHEN {_WTYPE} = 'BOOLEAN' THEN json_extract_string(record, '$.\"on_watchlist\"') = 'true' "
          f"WHEN {_WTYPE} IN ('UBIGINT','BIGINT','DOUBLE') "
          f"THEN CAST(json_extract_string(record, '$.\"on_watchlist\"') AS DOUBLE) <> 0 "
          f"WHEN {_WTYPE} = 'VARCHAR' THEN {_FLAG.format(x=_j('on_watchlist'))} END")
_WREADABLE = f"({_WTYPE} IS NULL OR {_WTYPE} = 'NULL' OR ({_WFLAG}) IS NOT NULL)"
_INSTANT = (r"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}"
            r"(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?') THEN "
            r"timezone('UTC', try_cast(CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            r"THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ)) END")

CLEAN_WATCHLIST_CTE = f"""
    SELECT customer_id, on_watchlist, watch_reason, source, loaded_at, file_name, ingestion_timestamp, record, reject_reason
    FROM (
      SELECT {_j('customer_id')} AS customer_id, CASE WHEN ok THEN {_WFLAG} END AS on_watchlist,
             {_j('watch_reason')} AS watch_reason, {_j('source')} AS source,
             {_INSTANT.format(x=_j('loaded_at'))} AS loaded_at,
             file_name, ingestion_timestamp, record,
             CASE WHEN NOT ok THEN 'malformed'
                  WHEN {_j('customer_id')} IS NULL OR trim({_j('customer_id')}) = '' THEN 'blank_key'
                  WHEN NOT {_WREADABLE} THEN 'bad_flag'
             END AS reject_reason
      FROM ({_JSON_DOCS.format(table='watchlist_raw')}))
"""

CLEAN_CTES = {
    "customer_master": CLEAN_CUSTOMERS_CTE,
    "claims_history": CLEAN_CLAIMS_CTE,
    "region_mapping": CLEAN_REGIONS_CTE,
    "product_family_rules": CLEAN_PRODUCT_RULES_CTE,
    "kyc_records": CLEAN_KYC_CTE,
    "watchlist": CLEAN_WATCHLIST_CTE,
}


def _silver_cte(name: str) -> str:
    feed = feeds.BY_NAME[name]
    values = ", ".join(c for c in feed.fields if c != feed.key)
    k = feed.key
    return f"""
    SELECT {k}, {values}, first_file AS file_name, first_ts AS validated_timestamp
    FROM (
      SELECT *,
        row_number() OVER (PARTITION BY {k} ORDER BY ingestion_timestamp DESC, file_name DESC, record DESC) AS rn,
        first_value(file_name) OVER (PARTITION BY {k} ORDER BY ingestion_timestamp ASC, file_name DESC, record DESC) AS first_file,
        min(ingestion_timestamp) OVER (PARTITION BY {k}) AS first_ts
      FROM clean_{name} WHERE reject_reason IS NULL)
    WHERE rn = 1
"""


# All cleaned and validated tables as one WITH list.
WITH_SILVER = "WITH " + ",\n".join(
    [f"clean_{n} AS ({CLEAN_CTES[n]})" for n in CLEAN_CTES]
    + [f"silver_{n} AS ({_silver_cte(n)})" for n in CLEAN_CTES]
)


def _clean_query(name: str) -> str:
    return f"{WITH_SILVER}\nSELECT * EXCLUDE (record) FROM clean_{name}"


CLEAN_CUSTOMERS = _clean_query("customer_master")
CLEAN_CLAIMS = _clean_query("claims_history")
CLEAN_REGIONS = _clean_query("region_mapping")
CLEAN_PRODUCT_RULES = _clean_query("product_family_rules")
# Cleaning reports blank documents as malformed; the validated tables ignore them.
_IGNORE_BLANK = r" AND NOT regexp_matches(json_payload, '^ *\r?$')"
CLEAN_KYC = _clean_query("kyc_records").replace(_IGNORE_BLANK, "")
CLEAN_WATCHLIST = _clean_query("watchlist").replace(_IGNORE_BLANK, "")

SILVER_CUSTOMER_MASTER = f"{WITH_SILVER}\nSELECT * FROM silver_customer_master"
SILVER_CLAIMS_HISTORY = f"{WITH_SILVER}\nSELECT * FROM silver_claims_history"
SILVER_REGION_MAPPING = f"{WITH_SILVER}\nSELECT * FROM silver_region_mapping"
SILVER_PRODUCT_FAMILY_RULES = f"{WITH_SILVER}\nSELECT * FROM silver_product_family_rules"
SILVER_KYC_RECORDS = f"{WITH_SILVER}\nSELECT * FROM silver_kyc_records"
SILVER_WATCHLIST = f"{WITH_SILVER}\nSELECT * FROM silver_watchlist"

AS_OF = "DATE '2026-02-01'"

_AGE = ("CAST(trunc(((year({d}) - year(dob)) * 12 + (month({d}) - month(dob))) / 12) AS BIGINT)")

WITH_DECISIONS = WITH_SILVER + f""",
claim_counts AS (
  SELECT customer_id, count(*) AS total_claims FROM silver_claims_history GROUP BY customer_id),
city_risk AS (
  SELECT city, risk_flag AS city_risk FROM (
    SELECT city, risk_flag, row_number() OVER (PARTITION BY city ORDER BY
      CASE upper(risk_flag) WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 3 WHEN 'MED' THEN 2
                            WHEN 'LOW' THEN 1 ELSE 0 END DESC, risk_flag DESC) AS rn
    FROM silver_region_mapping) WHERE rn = 1),
profile AS (
  SELECT c.customer_id, c.full_name AS customer_name, {_AGE.format(d=AS_OF)} AS age,
         coalesce(k.kyc_level, 'NONE') AS kyc_status, coalesce(r.city_risk, 'LOW') AS region_risk,
         coalesce(w.on_watchlist, false) AS fraud_watchlist,
         coalesce(n.total_claims, 0) AS past_claims_count
  FROM silver_customer_master c
  LEFT JOIN city_risk r ON c.city = r.city
  LEFT JOIN silver_kyc_records k ON c.customer_id = k.customer_id
  LEFT JOIN silver_watchlist w ON c.customer_id = w.customer_id
  LEFT JOIN claim_counts n ON c.customer_id = n.customer_id),
decided AS (
  SELECT *, CASE WHEN fraud_watchlist THEN 1
                 WHEN age IS NOT NULL AND age < 18 THEN 2
                 WHEN upper(region_risk) = 'HIGH' THEN 3
                 WHEN upper(kyc_status) IN ('PARTIAL', 'PENDING', 'NONE') THEN 4
                 WHEN past_claims_count >= 2 THEN 5 ELSE 6 END AS branch
  FROM profile),
families AS (SELECT DISTINCT product_family FROM silver_product_family_rules)
"""

_STATUS = "CASE WHEN branch <= 2 THEN 'REJECT' WHEN branch <= 5 THEN 'REFER' ELSE 'APPROVE' END"

ELIGIBILITY_DECISIONS = WITH_DECISIONS + f"""
SELECT d.customer_id, f.product_family, {_STATUS} AS decision_status,
       CAST(json_merge_patch('{{}}', json_object(
         'age', d.age, 'customer_name', d.customer_name, 'fraud_watchlist', d.fraud_watchlist,
         'kyc_status', d.kyc_status, 'past_claims_count', d.past_claims_count,
         'product_family', f.product_family, 'region_risk', d.region_risk)) AS VARCHAR) AS decision_details
FROM decided d, families f
"""

EVALUATE_ELIGIBILITY = WITH_DECISIONS + f"""
SELECT customer_id, CAST(branch AS INTEGER) AS branch, {_STATUS} AS decision_status FROM decided
"""

PROFILE_DEFAULTS = WITH_DECISIONS + """
SELECT customer_id, customer_name, age, kyc_status, region_risk, fraud_watchlist,
       CAST(past_claims_count AS BIGINT) AS past_claims_count FROM profile
"""

CUSTOMER_AGE = WITH_SILVER + f"""
SELECT customer_id, dob, {_AGE.format(d=AS_OF)} AS age FROM silver_customer_master
"""

CLAIMS_PER_CUSTOMER = WITH_DECISIONS + "SELECT customer_id, total_claims FROM claim_counts"

ENRICH_REGION_RISK = WITH_DECISIONS + """
SELECT c.customer_id, c.city, r.city_risk
FROM silver_customer_master c LEFT JOIN city_risk r ON c.city = r.city
"""

ELIGIBILITY_MATRIX = WITH_DECISIONS + """
SELECT c.customer_id, f.product_family FROM silver_customer_master c, families f
"""

CUSTOMER_DECISIONS = WITH_DECISIONS + f"""
SELECT customer_id, {_STATUS} AS decision_status,
       CAST(json_merge_patch('{{}}', json_object(
         'age', age, 'customer_name', customer_name, 'fraud_watchlist', fraud_watchlist,
         'kyc_status', kyc_status, 'past_claims_count', past_claims_count,
         'region_risk', region_risk)) AS VARCHAR) AS decision_details
FROM decided
"""

DECISION_PAYLOAD = f"SELECT customer_id, product_family, decision_details FROM ({ELIGIBILITY_DECISIONS})"

ENRICH_KYC = WITH_DECISIONS + """
SELECT c.customer_id, k.kyc_level FROM silver_customer_master c
LEFT JOIN silver_kyc_records k ON c.customer_id = k.customer_id
"""

ENRICH_WATCHLIST = WITH_DECISIONS + """
SELECT c.customer_id, w.on_watchlist FROM silver_customer_master c
LEFT JOIN silver_watchlist w ON c.customer_id = w.customer_id
"""

ENRICH_CLAIM_COUNTS = WITH_DECISIONS + """
SELECT c.customer_id, n.total_claims FROM silver_customer_master c
LEFT JOIN claim_counts n ON c.customer_id = n.customer_id
"""


def _blank(col: str) -> str:
    return rf"({col} IS NULL OR regexp_matches({col}, '^ *\r?$'))"


DROP_BLANK_LINES = " UNION ALL ".join(
    f"SELECT '{f.name}' AS feed, count(*) FILTER (WHERE NOT {_blank('raw_data')}) AS kept, "
    f"count(*) FILTER (WHERE {_blank('raw_data')}) AS dropped FROM {f.table}"
    for f in feeds.CSV_FEEDS)

FEED_FILE_AUDIT = WITH_SILVER + "\n" + " UNION ALL ".join(f"""
SELECT '{f.name}' AS feed, l.file_name, max(l.ingestion_timestamp) AS loaded_at, count(*) AS records,
       count(*) FILTER (WHERE {_blank('l.' + f.payload)}) AS blank,
       (SELECT count(*) FROM clean_{f.name} c WHERE c.file_name = l.file_name AND c.reject_reason IS NOT NULL) AS rejected,
       count(*) - count(*) FILTER (WHERE {_blank('l.' + f.payload)})
         - (SELECT count(*) FROM clean_{f.name} c WHERE c.file_name = l.file_name AND c.reject_reason IS NOT NULL) AS accepted,
       (SELECT count(DISTINCT {f.key}) FROM clean_{f.name} c WHERE c.file_name = l.file_name AND c.reject_reason IS NULL) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {f.payload} FROM {f.table} x WHERE x.file_name = l.file_name)) AS repeated
FROM {f.table} l GROUP BY l.file_name""" for f in feeds.FEEDS)

REJECTS_REPORT = WITH_SILVER + "\n" + " UNION ALL ".join(f"""
SELECT '{f.name}' AS feed, file_name, reject_reason AS reason, count(*) AS rejected, min(record) AS example
FROM clean_{f.name} WHERE reject_reason IS NOT NULL GROUP BY file_name, reject_reason""" for f in feeds.FEEDS)


def _versions(f) -> str:
    values = ", ".join(c for c in f.fields if c != f.key)
    return f"""
SELECT '{f.name}' AS feed, {f.key} AS key_value, count(DISTINCT ({values})) AS versions, count(*) AS rows,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM clean_{f.name} WHERE reject_reason IS NULL GROUP BY {f.key} HAVING count(DISTINCT ({values})) >= 2"""


DUPLICATE_KEY_VERSIONS = WITH_SILVER + "\n" + " UNION ALL ".join(_versions(f) for f in feeds.FEEDS)


def _late(f) -> str:
    return f"""
SELECT '{f.name}' AS feed, lf.file_name, lf.stamp, lf.loaded_at,
       CAST(floor((epoch_us(lf.loaded_at) - epoch_us(lf.stamp)) / 3600000000) AS BIGINT) AS delay_hours,
       (SELECT count(DISTINCT a.{f.key}) FROM clean_{f.name} a
        WHERE a.file_name = lf.file_name AND a.reject_reason IS NULL
          AND EXISTS (SELECT 1 FROM clean_{f.name} b JOIN files_{f.name} fb ON b.file_name = fb.file_name
                      WHERE b.reject_reason IS NULL AND b.{f.key} = a.{f.key}
                        AND fb.stamp > lf.stamp AND fb.loaded_at < lf.loaded_at)) AS keys_regressed
FROM files_{f.name} lf WHERE lf.loaded_at > lf.stamp + INTERVAL 24 HOUR"""


LATE_FILE_REPORT = WITH_SILVER + "".join(f""",
files_{f.name} AS (
  SELECT file_name, max(ingestion_timestamp) AS loaded_at,
         try_strptime(regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{4}})_', 1), '%Y%m%d_%H%M') AS stamp
  FROM {f.table} GROUP BY file_name)""" for f in feeds.FEEDS) + "\n" + " UNION ALL ".join(
    _late(f) for f in feeds.FEEDS)

KYC_LEVEL_DISTRIBUTION = WITH_SILVER + """
SELECT kyc_level, count(*) AS customers,
       (upper(kyc_level) IN ('PARTIAL', 'PENDING', 'NONE') OR kyc_level IS NULL) AS refers
FROM silver_kyc_records GROUP BY kyc_level
"""

ORPHAN_CLAIMS = WITH_SILVER + """
SELECT product_family,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM silver_customer_master)) AS orphan_claims,
       count(*) FILTER (WHERE customer_id = '' AND customer_id NOT IN (SELECT customer_id FROM silver_customer_master)) AS blank_customer,
       count(*) AS all_claims
FROM silver_claims_history GROUP BY product_family
"""

DECISION_SUMMARY = f"""
SELECT product_family, decision_status, count(*) AS decisions,
       count(*) / sum(count(*)) OVER (PARTITION BY product_family) AS share
FROM ({ELIGIBILITY_DECISIONS}) GROUP BY product_family, decision_status
"""

DECISION_BRANCH_COUNTS = WITH_DECISIONS + f"""
SELECT CAST(branch AS INTEGER) AS branch, {_STATUS} AS decision_status, count(*) AS customers,
       count(*) FILTER (WHERE past_claims_count > 1000) AS hot
FROM decided GROUP BY branch
"""

_CASCADE = ("CASE WHEN fraud_watchlist THEN 1 WHEN {a} IS NOT NULL AND {a} < 18 THEN 2 "
            "WHEN upper(region_risk) = 'HIGH' THEN 3 "
            "WHEN upper(kyc_status) IN ('PARTIAL', 'PENDING', 'NONE') THEN 4 "
            "WHEN past_claims_count >= 2 THEN 5 ELSE 6 END")

DECISION_CHANGES_BETWEEN_DATES = WITH_DECISIONS + f""",
two AS (
  SELECT p.*, {_AGE.format(d="DATE '2025-12-01'")} AS old_age
  FROM profile p JOIN silver_customer_master USING (customer_id)),
branches AS (
  SELECT customer_id, old_age, age AS new_age, {_CASCADE.format(a='old_age')} AS old_branch,
         {_CASCADE.format(a='age')} AS new_branch FROM two)
SELECT customer_id,
       CASE WHEN old_branch <= 2 THEN 'REJECT' WHEN old_branch <= 5 THEN 'REFER' ELSE 'APPROVE' END AS old_status,
       CASE WHEN new_branch <= 2 THEN 'REJECT' WHEN new_branch <= 5 THEN 'REFER' ELSE 'APPROVE' END AS new_status,
       CAST(old_branch AS INTEGER) AS old_branch, CAST(new_branch AS INTEGER) AS new_branch, old_age, new_age
FROM branches WHERE old_branch <> new_branch
"""

UNMAPPED_CITY_CUSTOMERS = WITH_SILVER + """
SELECT city, count(*) AS customers,
       EXISTS (SELECT 1 FROM silver_region_mapping r WHERE upper(trim(r.city)) = upper(trim(c.city))) AS near_match
FROM silver_customer_master c
WHERE NOT EXISTS (SELECT 1 FROM silver_region_mapping r WHERE r.city = c.city)
GROUP BY city
"""

CLAIMS_SUMMARY_BY_FAMILY = WITH_SILVER + """
SELECT product_family, CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, count(*) AS claims,
       CAST(sum(claim_amount) AS DECIMAL(38,0)) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS fraud_claims, count(DISTINCT customer_id) AS customers
FROM silver_claims_history GROUP BY ALL
"""

WATCHLIST_HITS_BY_SOURCE = WITH_SILVER + """
SELECT source, watch_reason, count(*) AS flagged,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM silver_customer_master)) AS known
FROM silver_watchlist WHERE on_watchlist GROUP BY source, watch_reason
"""

REGION_RISK_CONFLICTS = WITH_DECISIONS + """
SELECT m.city, count(*) AS regions, count(DISTINCT m.risk_flag) AS risks, any_value(r.city_risk) AS chosen
FROM silver_region_mapping m JOIN city_risk r ON m.city = r.city
GROUP BY m.city HAVING count(DISTINCT m.risk_flag) > 1
"""

TOP_CLAIMANTS = WITH_DECISIONS + """
SELECT CAST(row_number() OVER (ORDER BY total_claims DESC, customer_id) AS INTEGER) AS rank, customer_id, total_claims,
       customer_id IN (SELECT customer_id FROM silver_customer_master) AS known
FROM claim_counts WHERE customer_id <> ''
ORDER BY total_claims DESC, customer_id LIMIT 10
"""

CUSTOMERS_MISSING_KYC = WITH_DECISIONS + """
SELECT d.customer_id, d.kyc_status,
       d.customer_id IN (SELECT customer_id FROM silver_kyc_records) AS has_kyc_row, c.city
FROM decided d JOIN silver_customer_master c USING (customer_id) WHERE d.branch = 4
"""

SILVER_STATE_AS_OF = WITH_SILVER.replace(
    "WHERE raw_data IS NOT NULL", "WHERE ingestion_timestamp < TIMESTAMP '2025-07-01 00:00:00' AND raw_data IS NOT NULL"
) + "\nSELECT * EXCLUDE (validated_timestamp) FROM silver_customer_master"

INGEST_SKIP_MALFORMED = WITH_SILVER + "\n" + " UNION ALL ".join(f"""
SELECT '{f.name}' AS feed, file_name, record AS json_payload, ingestion_timestamp, count(*) AS n,
       CASE WHEN any_value(ok) THEN 'good' ELSE 'malformed' END AS status
FROM ({_JSON_DOCS.format(table=f.table).split("WHERE")[0]} WHERE json_payload IS NOT NULL)
GROUP BY file_name, record, ingestion_timestamp""" for f in feeds.JSON_FEEDS)

MASK_TAGGED_COLUMNS = WITH_SILVER + """
SELECT r.role, c.customer_id,
       CASE WHEN r.role IN ('ACCOUNTADMIN', 'MANAGER') THEN c.full_name ELSE '***MASKED_PII***' END AS full_name,
       c.gender, c.dob,
       CASE WHEN r.role IN ('ACCOUNTADMIN', 'MANAGER') THEN c.mobile_number ELSE '***MASKED_PII***' END AS mobile_number,
       CASE WHEN r.role IN ('ACCOUNTADMIN', 'MANAGER') THEN c.email ELSE '***MASKED_PII***' END AS email,
       c.region_risk, c.city, c.country
FROM silver_customer_master c,
     (VALUES ('ACCOUNTADMIN'), ('MANAGER'), ('SALESPERSON'), ('DATA_USER')) r(role)
"""

MASK_DECISION_PAYLOAD = WITH_DECISIONS + f"""
SELECT d.customer_id, f.product_family, {_STATUS} AS decision_status,
       CAST(json_merge_patch('{{}}', json_object(
         'age', d.age, 'customer_name', '***MASKED_PII***', 'fraud_watchlist', d.fraud_watchlist,
         'kyc_status', d.kyc_status, 'past_claims_count', d.past_claims_count,
         'product_family', f.product_family, 'region_risk', d.region_risk)) AS VARCHAR) AS decision_details
FROM decided d, families f
"""

PREVIEW_TABLE = f"""
SELECT customer_id, decision_status FROM ({ELIGIBILITY_DECISIONS})
ORDER BY customer_id, product_family LIMIT 5
"""

BRONZE_APPEND_LINEAGE = " UNION ALL ".join(f"""
SELECT '{f.name}' AS feed, ingestion_timestamp, count(DISTINCT file_name) AS files, count(*) AS rows,
       count(*) FILTER (WHERE {f.payload} IS NULL) AS null_rows
FROM {f.table} GROUP BY ingestion_timestamp""" for f in feeds.FEEDS)

REJECTS_TREND_BY_DAY = WITH_SILVER + "\n" + " UNION ALL ".join(f"""
SELECT '{f.name}' AS feed, CAST(ingestion_timestamp AS DATE) AS load_date, reject_reason AS reason,
       count(*) AS rejected, count(DISTINCT file_name) AS files
FROM clean_{f.name} WHERE reject_reason IS NOT NULL GROUP BY ALL""" for f in feeds.FEEDS)

CLAIM_VELOCITY_BY_CUSTOMER = WITH_SILVER + """
SELECT customer_id, claim_date, claims,
       sum(claims) OVER (PARTITION BY customer_id ORDER BY claim_date
                         RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS claims_30d,
       sum(claims) OVER (PARTITION BY customer_id ORDER BY claim_date
                         RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS claims_90d
FROM (SELECT customer_id, claim_date, count(*) AS claims FROM silver_claims_history
      WHERE claim_date IS NOT NULL GROUP BY customer_id, claim_date)
"""

KYC_EXPIRY_REPORT = WITH_SILVER + """
SELECT kyc_level, count(*) AS customers,
       count(*) FILTER (WHERE kyc_completed_on < DATE '2026-02-01' - INTERVAL 730 DAY) AS expired,
       count(*) FILTER (WHERE kyc_completed_on IS NULL) AS missing_date,
       min(kyc_completed_on) AS oldest
FROM silver_kyc_records GROUP BY kyc_level
"""
