"""DuckDB reference queries that tests compare against each stream's final output table."""

from postlake.operators.sql import (
    ACCEPTED_POSTS,
    FETCHED,
    HAS_KEY,
    LATEST_SNAPSHOTS,
    MERGED_POSTS,
    PARSED_DELIVERIES,
    POST_SELECT_LIST,
    TOP_POSTS,
    VALID_MESSAGES,
    detected_labels,
    predictions,
)
from postlake.plans.sql import COMPACT_POSTS, HARVEST_NEW_POSTS, MERGE_POST_FILES

INGEST = f"SELECT {POST_SELECT_LIST} FROM {PARSED_DELIVERIES} WHERE reason IS NULL"

HARVEST_THEN_INGEST = f"""
SELECT {POST_SELECT_LIST}
FROM (SELECT * REPLACE (coalesce(upvotes, 0) AS upvotes, coalesce(num_comments, 0) AS num_comments)
      FROM {TOP_POSTS})
WHERE least(date_iso, upvotes, num_comments) >= -2147483648
  AND greatest(date_iso, upvotes, num_comments) <= 2147483647"""

INGEST_DEAD_LETTERS = f"""
SELECT message_id, published_at, payload, reason
FROM {PARSED_DELIVERIES} WHERE reason IS NOT NULL"""

INGEST_DEDUPLICATED = (
    f"SELECT message_id, published_at, {POST_SELECT_LIST} FROM {VALID_MESSAGES}"
)

STREAM_POST_FILES = f"SELECT file_name, {POST_SELECT_LIST} FROM {ACCEPTED_POSTS}"

_LATEST_MESSAGES = f"""(
  SELECT * FROM {VALID_MESSAGES} WHERE {HAS_KEY} QUALIFY row_number() OVER (
    PARTITION BY subreddit, id ORDER BY published_at DESC, message_id DESC) = 1)"""

STREAM_UPSERT_POSTS = f"""
WITH latest AS {_LATEST_MESSAGES}
SELECT {POST_SELECT_LIST}, message_id, published_at FROM latest
UNION ALL
SELECT {POST_SELECT_LIST}, NULL, NULL FROM {MERGED_POSTS} ANTI JOIN latest USING (subreddit, id)"""

STREAM_CONVERT_SUBMISSIONS = f"""
SELECT {POST_SELECT_LIST}, fetched_at FROM {LATEST_SNAPSHOTS} WHERE drop_reason IS NULL"""

STREAM_TOP_POSTS = f"""
SELECT subreddit,
  CAST(row_number() OVER (PARTITION BY subreddit ORDER BY upvotes DESC, id) AS INT) AS post_rank,
  id, title, type, upvotes
FROM {_LATEST_MESSAGES} QUALIFY post_rank <= 200"""

STREAM_HOURLY_ACTIVITY = f"""
WITH deliveries AS (
  SELECT *, reason IS NULL AS valid, row_number() OVER (PARTITION BY message_id) = 1 AS counts
  FROM {PARSED_DELIVERIES})
SELECT to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start,
  CASE WHEN valid THEN subreddit END AS subreddit, count(*) AS n_deliveries,
  count(*) FILTER (counts AND valid) AS n_valid,
  count(*) FILTER (counts AND NOT valid) AS n_invalid,
  count(*) FILTER (counts AND valid AND type = 'extMedia') AS n_media,
  CAST(sum(if(counts AND valid, upvotes, 0)) AS BIGINT) AS total_upvotes
FROM deliveries GROUP BY 1, 2"""

STREAM_HARVEST_BURSTS = f"""
WITH gaps AS (
  SELECT *, epoch_us(published_at)
    - lag(epoch_us(published_at)) OVER (PARTITION BY subreddit ORDER BY published_at) AS gap
  FROM {VALID_MESSAGES} WHERE subreddit IS NOT NULL),
numbered AS (
  SELECT *,
    count(*) FILTER (gap > 600000000) OVER (PARTITION BY subreddit ORDER BY published_at) AS burst
  FROM gaps)
SELECT subreddit, min(published_at) AS first_at, max(published_at) AS last_at,
  count(*) AS n_messages, count(*) FILTER (type = 'extMedia') AS n_media
FROM numbered GROUP BY subreddit, burst"""

STREAM_ENRICH_LABELS = f"""
SELECT message_id, id, subreddit, description, score, topicality
FROM {VALID_MESSAGES} JOIN {detected_labels(FETCHED, "url")} ON content = url
WHERE type = 'extMedia' AND id IS NOT NULL"""

STREAM_PREDICT_IMAGES = f"""
SELECT CAST(make_timestamp(epoch_us(modified_at)) AS DATE) AS stored_on, predicted AS label,
  count(*) AS n_files, avg(score) AS mean_score, count(*) FILTER (score < 0.5) AS n_unsure
FROM image_files LEFT JOIN {predictions("custom_v2")} USING (file_path) GROUP BY ALL"""

STREAM_MESSAGES = "SELECT payload FROM topic_messages"

STREAM_PARSE_POSTS = f"SELECT message_id, reason FROM {PARSED_DELIVERIES}"

STREAM_TO_ROWS = f"SELECT message_id, {POST_SELECT_LIST} FROM {PARSED_DELIVERIES} WHERE reason IS NULL"

MAINTAIN_POSTS_TABLE = f"""
WITH ingested AS (SELECT {POST_SELECT_LIST} FROM posts UNION ALL {INGEST}),
compacted AS (WITH posts AS (FROM ingested) SELECT {POST_SELECT_LIST} FROM ({COMPACT_POSTS})),
harvested AS (WITH posts AS (FROM compacted) FROM posts UNION ALL FROM ({HARVEST_NEW_POSTS})),
merged AS (WITH posts AS (FROM harvested) SELECT {POST_SELECT_LIST} FROM ({MERGE_POST_FILES}))
FROM merged"""
