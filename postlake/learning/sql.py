"""DuckDB reference queries for testing the model-independent rows and columns of each result."""

from postlake.operators.sql import (
    ARCHIVED,
    MANIFEST_STATES,
    MERGED_POSTS,
    readable_images,
)

CLASSIFIER_EXAMPLES = f"""
SELECT DISTINCT file_path, label, md5(file_path)[1] IN ('0', '1', '2', '3') AS held_out
FROM {MANIFEST_STATES} WHERE state = 'ok'"""

DETECTOR_EXAMPLES = f"""
WITH known AS (
  SELECT id, list(DISTINCT lower(description)) AS labels FROM image_labels
  WHERE description <> '' GROUP BY id),
images AS (
  SELECT id, labels,
    CASE WHEN labels IS NULL THEN 'new' WHEN md5(id)[1] IN ('0', '1', '2', '3') THEN 'test'
         ELSE 'train' END AS split
  FROM {readable_images(ARCHIVED, "id")} LEFT JOIN known USING (id)),
targets AS (
  SELECT target FROM (SELECT unnest(labels) AS target FROM images WHERE split = 'train')
  GROUP BY target ORDER BY count(*) DESC, target LIMIT 20)
SELECT id, label, split, list_contains(labels, label) AS known
FROM (SELECT *, unnest((SELECT list(target) FROM targets)) AS label FROM images)"""

CLUSTERED_FILES = f"SELECT file_path FROM {readable_images('image_files', 'file_path')}"

VOTE_EXAMPLES = f"""
SELECT subreddit, id, date_iso >= 1717200000 AS held_out,
  ln(1 + greatest(upvotes, 0)) AS log_upvotes
FROM {MERGED_POSTS} WHERE upvotes IS NOT NULL AND date_iso > 0"""

COMMUNITY_EXAMPLES = f"""
SELECT subreddit, id, date_iso >= 1717200000 AS held_out
FROM {MERGED_POSTS} JOIN communities ON subreddit = 'r/' || community
WHERE title IS NOT NULL AND date_iso > 0"""

TOPIC_SUBJECTS = f"""
SELECT 'post' AS kind, subreddit, id FROM {MERGED_POSTS}
UNION SELECT 'community', subreddit, NULL FROM {MERGED_POSTS}"""
