"""Reference SQL (DuckDB dialect) that states what some jobs return, over the
stored tables registered as views under their names. Tests compare the jobs
with these statements."""

# Latest commit per group and topic partition, ties to the larger offset.
COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at
FROM offset_commits
GROUP BY group_id, topic, "partition"
"""

# Position, stored end and unread records per group and committed partition.
CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM offset_commits GROUP BY ALL
), stored AS (
  SELECT DISTINCT topic, "partition", "offset" FROM change_records
  UNION
  SELECT DISTINCT topic, "partition", "offset" FROM post_records
)
SELECT p.group_id, p.topic, p."partition", p.position,
       (SELECT max(s."offset") + 1 FROM stored s WHERE s.topic = p.topic AND s."partition" = p."partition") AS end_offset,
       (SELECT count(*) FROM stored s WHERE s.topic = p.topic AND s."partition" = p."partition"
          AND s."offset" >= p.position) AS unread
FROM pos p
"""

# Per topic partition: rows, distinct offsets, offset and time ranges, distinct keys.
DELIVERY_AUDIT_SQL = """
WITH stored AS (
  SELECT key, topic, "partition", "offset", "timestamp" FROM change_records
  UNION ALL
  SELECT key, topic, "partition", "offset", "timestamp" FROM post_records
)
SELECT topic, "partition", count(*) AS stored_rows, count(DISTINCT "offset") AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT key) AS keys
FROM stored GROUP BY ALL
"""

# All distinct records per epoch-aligned ten-second window.
TEN_SECOND_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_records),
w AS (SELECT (epoch_us("timestamp") // 10000000) * 10000000 AS start_us FROM r)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
       count(*) AS event_count
FROM w GROUP BY start_us
"""

# One row per stored position.
CHANGE_REPLAY_DEDUPE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM change_records
"""

# Every stored row, copies included.
RECORD_LISTING_SQL = """
SELECT key, value, "partition", "offset" FROM change_records
"""

# Target index per distinct record of both topics.
INDEX_ROUTING_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN topic = 'site.changes' THEN 'changes' ELSE topic END AS "index"
FROM (SELECT topic, "partition", "offset" FROM change_records
      UNION ALL SELECT topic, "partition", "offset" FROM post_records)
"""

# Records at or after the 'index-writer' group's positions on 'site.changes'.
RESUME_AFTER_COMMITS_SQL = """
WITH pos AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM offset_commits WHERE group_id = 'index-writer' AND topic = 'site.changes' GROUP BY ALL
)
SELECT DISTINCT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM change_records r LEFT JOIN pos p ON r."partition" = p."partition"
WHERE r.topic = 'site.changes' AND (p.position IS NULL OR r."offset" >= p.position)
"""

# Pause owed after each response with 0 to 10 calls left.
ISSUE_RATE_LIMIT_WAITS_SQL = """
WITH h AS (
  SELECT fetch_id, status, headers['X-RateLimit-Remaining'] AS rem, headers['X-RateLimit-Reset'] AS rst, fetched_at
  FROM issue_pages
), v AS (
  SELECT fetch_id, status, CAST(rem AS BIGINT) AS remaining,
         (CAST(rst AS BIGINT) * 1000000 - epoch_us(fetched_at)) // 1000000 AS delta
  FROM h WHERE regexp_full_match(rem, '[0-9]+') AND regexp_full_match(rst, '[0-9]+')
)
SELECT fetch_id, status, CAST(remaining AS INTEGER) AS remaining,
       CAST(greatest(CASE WHEN remaining = 0 THEN delta ELSE ceil(delta / remaining) END, 0) AS BIGINT) AS wait_s
FROM v WHERE remaining BETWEEN 0 AND 10
"""

BY_JOB = {
    "committed_positions": COMMITTED_POSITIONS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "ten_second_counts": TEN_SECOND_COUNTS_SQL,
    "change_replay_dedupe": CHANGE_REPLAY_DEDUPE_SQL,
    "record_listing": RECORD_LISTING_SQL,
    "index_routing": INDEX_ROUTING_SQL,
    "resume_after_commits": RESUME_AFTER_COMMITS_SQL,
    "issue_rate_limit_waits": ISSUE_RATE_LIMIT_WAITS_SQL,
}
