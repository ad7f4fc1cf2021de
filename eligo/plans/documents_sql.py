"""Reference SQL (DuckDB dialect) of the key inventory."""

from eligo import feeds
from eligo.plans.reference_sql import WITH_SILVER

JSON_KEY_INVENTORY = WITH_SILVER + " UNION ALL ".join(f"""
SELECT '{feed.name}' AS feed, key,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type,
       count(*) AS records, count(DISTINCT file_name) AS files, min(ingestion_timestamp) AS first_loaded,
       max(ingestion_timestamp) AS last_loaded, key IN {feed.fields} AS used
FROM (SELECT record, file_name, ingestion_timestamp FROM clean_{feed.name} WHERE reject_reason IS DISTINCT FROM 'malformed') AS r,
     json_each(r.record)
GROUP BY ALL""" for feed in feeds.JSON_FEEDS)
