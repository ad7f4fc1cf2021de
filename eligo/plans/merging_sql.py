"""Reference SQL (DuckDB dialect) of the merge log."""

from eligo import feeds
from eligo.plans.reference_sql import WITH_SILVER


def _log(feed: feeds.Feed) -> str:
    values = ", ".join(c for c in feed.fields if c != feed.key)
    return f"""
SELECT '{feed.name}' AS feed, CAST(quarter AS DATE) AS quarter, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(unchanged, 0) AS unchanged, coalesce(rejected, 0) AS rejected,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY quarter) AS BIGINT) AS table_rows
FROM (SELECT DISTINCT date_trunc('quarter', ingestion_timestamp) AS quarter FROM {feed.table})
LEFT JOIN (
  SELECT quarter, count(*) FILTER (WHERE turn = 1) AS inserted,
         count(*) FILTER (WHERE turn > 1 AND v IS DISTINCT FROM before) AS updated,
         count(*) FILTER (WHERE turn > 1 AND v IS NOT DISTINCT FROM before) AS unchanged
  FROM (
    SELECT quarter, v, lag(v) OVER own AS before, row_number() OVER own AS turn FROM (
      SELECT {feed.key}, date_trunc('quarter', ingestion_timestamp) AS quarter, row({values}) AS v,
             row_number() OVER (PARTITION BY {feed.key}, date_trunc('quarter', ingestion_timestamp)
                                ORDER BY ingestion_timestamp DESC, file_name DESC, record DESC) AS rn
      FROM clean_{feed.name} WHERE reject_reason IS NULL) WHERE rn = 1
    WINDOW own AS (PARTITION BY {feed.key} ORDER BY quarter))
  GROUP BY quarter) USING (quarter)
LEFT JOIN (
  SELECT date_trunc('quarter', ingestion_timestamp) AS quarter, count(*) AS rejected
  FROM clean_{feed.name} WHERE reject_reason IS NOT NULL GROUP BY ALL) USING (quarter)"""


SILVER_MERGE_LOG = WITH_SILVER + " UNION ALL ".join(_log(feed) for feed in feeds.FEEDS)
