"""DuckDB reference queries that produce the expected results for the report tests."""

from postlake.operators.sql import (
    ARCHIVED,
    FETCHED,
    IMAGE_TAGS,
    HAS_KEY,
    LATEST_SNAPSHOTS,
    MERGED_POSTS,
    PARSED_LINES,
    VALID_MESSAGES,
    readable_images,
)
from postlake.plans.sql import IMAGE_KEYS

AUDIT_POSTS_TABLE = """
SELECT subreddit, count(*) AS n_rows, count(*) - count(DISTINCT posts) AS n_repeats,
  count(*) - count(id) AS n_no_id,
  count(*) FILTER (id <> md5(title || date_iso || '.0')) AS n_id_mismatch,
  count(*) FILTER ((type IN ('self', 'question', 'link', 'extMedia')) IS NOT TRUE) AS n_odd_type,
  count(*) FILTER (type = 'extMedia' AND concat(content) = '') AS n_media_without_url,
  count(*) FILTER (coalesce(date_iso, 0) <= 0) AS n_undated,
  count(*) FILTER (coalesce(upvotes, -1) < 0 OR coalesce(num_comments, -1) < 0) AS n_bad_counts
FROM posts GROUP BY subreddit"""

POST_ID_COLLISIONS = """
SELECT id, count(*) AS n_rows, count(DISTINCT link) AS n_links,
  count(DISTINCT subreddit) AS n_communities,
  count(DISTINCT content) FILTER (type = 'extMedia' AND content <> '') AS n_image_urls,
  min(link) AS first_link, n_image_urls >= 2 AS archive_clash
FROM posts WHERE id IS NOT NULL AND link IS NOT NULL GROUP BY id HAVING n_links >= 2"""

IMAGE_STORAGE_KEYS = f"""
SELECT *, count(*) OVER (PARTITION BY training_key) AS n_sharing
FROM (SELECT DISTINCT * FROM ({IMAGE_KEYS}) WHERE {HAS_KEY} AND title IS NOT NULL)"""

AUDIT_IMAGE_ARCHIVE = f"""
WITH media AS (SELECT id, count(*) AS n_posts FROM posts WHERE type = 'extMedia' GROUP BY id),
labelled AS (SELECT id, count(*) AS n_labels FROM image_labels GROUP BY id),
files AS (
  SELECT id, octet_length(body) AS n_bytes, width
  FROM {ARCHIVED} LEFT JOIN {readable_images(ARCHIVED, "id")} USING (id))
SELECT id, coalesce(n_posts, 0) AS n_post_rows, coalesce(n_labels, 0) AS n_label_rows, n_bytes,
  CASE WHEN n_posts IS NULL THEN 'orphan' WHEN n_bytes IS NULL THEN 'missing'
       WHEN width IS NULL THEN 'unreadable' WHEN n_labels IS NULL THEN 'unlabelled'
       ELSE 'complete' END AS state
FROM media FULL JOIN labelled USING (id) FULL JOIN files USING (id) WHERE id IS NOT NULL"""

SCAN_IMAGE_FILES = f"""
SELECT file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
  octet_length(body) AS n_bytes, md5(body) AS body_md5, width IS NOT NULL AS readable, width, height
FROM image_files LEFT JOIN {readable_images("image_files", "file_path")} USING (file_path)"""

MEDIA_HOST_HEALTH = f"""
SELECT nullif(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '') AS host, count(*) AS n_urls,
  count(*) - count(http_status) AS n_timeouts,
  count(*) FILTER (http_status <> 200) AS n_http_errors, count(width) AS n_images,
  count(*) FILTER (http_status = 200 AND width IS NULL) AS n_not_images,
  CAST(coalesce(sum(length(bytes) // 2), 0) AS BIGINT) AS image_bytes,
  n_images / n_urls AS image_share
FROM url_responses LEFT JOIN {readable_images(FETCHED, "url")} USING (url) GROUP BY host"""

RECONCILE_FILES_AND_TOPIC = f"""
WITH files AS (
  SELECT subreddit, id, count(*) AS n_files, max(coalesce(upvotes, 0)) AS file_upvotes
  FROM {PARSED_LINES} WHERE {HAS_KEY} GROUP BY ALL),
topic AS (
  SELECT subreddit, id, count(*) AS n_topic, max(upvotes) AS topic_upvotes
  FROM {VALID_MESSAGES} WHERE {HAS_KEY} GROUP BY ALL)
SELECT subreddit, id, coalesce(n_files, 0) AS n_lines, coalesce(n_topic, 0) AS n_messages,
  file_upvotes, topic_upvotes,
  CASE WHEN n_topic IS NULL THEN 'files_only' WHEN n_files IS NULL THEN 'topic_only'
       WHEN file_upvotes = topic_upvotes THEN 'match' ELSE 'differs' END AS state
FROM files FULL JOIN topic USING (subreddit, id)"""

COMMUNITY_SUMMARY = f"""
SELECT subreddit, type, count(*) AS n_posts, count(DISTINCT author) AS n_authors,
  CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS total_upvotes,
  CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments,
  median(upvotes) AS median_upvotes
FROM (SELECT * REPLACE (coalesce(type, 'unknown') AS type) FROM {MERGED_POSTS})
GROUP BY CUBE (subreddit, type)"""

_DATED_POSTS = f"""(
  SELECT *, make_timestamp(date_iso * 1000000) AS made_at FROM {MERGED_POSTS} WHERE date_iso > 0)"""

POSTING_HOURS = f"""
SELECT subreddit, CAST(isodow(made_at) AS INT) AS day_of_week,
  CAST(hour(made_at) AS INT) AS hour_of_day, count(*) AS n_posts,
  count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share, avg(upvotes) AS mean_upvotes
FROM {_DATED_POSTS} GROUP BY subreddit, day_of_week, hour_of_day"""

TOP_AUTHORS_PER_COMMUNITY = f"""
WITH authors AS (
  SELECT subreddit, author, count(*) AS n_posts,
    CAST(sum(coalesce(upvotes, 0)) AS BIGINT) AS total_upvotes,
    first(id ORDER BY coalesce(upvotes, 0) DESC, id) AS best_id
  FROM {MERGED_POSTS} WHERE author IS NOT NULL GROUP BY ALL)
SELECT subreddit,
  CAST(row_number() OVER (PARTITION BY subreddit ORDER BY total_upvotes DESC, author) AS INT)
    AS author_rank,
  author, n_posts, total_upvotes,
  n_posts / sum(n_posts) OVER (PARTITION BY subreddit) AS post_share, best_id
FROM authors QUALIFY author_rank <= 10"""

RISING_SUBMISSIONS = """
WITH risers AS (
  SELECT regexp_replace(max_by(subreddit_name_prefixed, fetched_at), '^r/', '') AS community,
    permalink, max_by(ups, fetched_at) - min_by(ups, fetched_at) AS ups_gained,
    ups_gained / ((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 3600000000)
      AS ups_per_hour
  FROM submissions WHERE ups IS NOT NULL GROUP BY permalink HAVING ups_gained > 0)
SELECT *,
  CAST(row_number() OVER (PARTITION BY community ORDER BY ups_per_hour DESC, permalink) AS INT)
    AS rise_rank
FROM risers QUALIFY rise_rank <= 10"""

LABELLED_POSTS = f"""
SELECT subreddit, id, title, content, upvotes,
  coalesce(list(label ORDER BY score DESC, label) FILTER (label IS NOT NULL), []) AS label_list,
  max(score) AS top_score
FROM {MERGED_POSTS} LEFT JOIN {IMAGE_TAGS} USING (subreddit, id)
WHERE type = 'extMedia' GROUP BY subreddit, id, title, content, upvotes"""

TOP_LABELS_PER_COMMUNITY = f"""
WITH tags AS (
  SELECT *, count(DISTINCT id) OVER (PARTITION BY subreddit) AS n_here,
    count(*) OVER (PARTITION BY label) / count(DISTINCT (subreddit, id)) OVER () AS overall
  FROM {IMAGE_TAGS})
SELECT subreddit,
  CAST(row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, label) AS INT)
    AS label_rank,
  label, count(*) AS n_images, avg(score) AS mean_score, count(*) / n_here AS share,
  count(*) / n_here / overall AS lift
FROM tags GROUP BY subreddit, label, n_here, overall QUALIFY label_rank <= 10"""

LABEL_ENGAGEMENT = f"""
WITH media AS (
  SELECT *, avg(upvotes) OVER (PARTITION BY subreddit) AS usual
  FROM {MERGED_POSTS} WHERE type = 'extMedia' AND upvotes IS NOT NULL)
SELECT label, count(*) AS n_posts, avg(upvotes) AS mean_upvotes, median(upvotes) AS median_upvotes,
  avg(num_comments) AS mean_comments, avg((upvotes > usual)::INT) AS share_above_community
FROM media JOIN {IMAGE_TAGS} USING (subreddit, id) GROUP BY label"""

LABEL_COOCCURRENCE = f"""
WITH tags AS (
  SELECT *, count(*) OVER (PARTITION BY label) AS n,
    count(DISTINCT (subreddit, id)) OVER () AS n_all
  FROM {IMAGE_TAGS})
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
  count(*) / (a.n + b.n - count(*)) AS jaccard, count(*) * a.n_all / (a.n * b.n) AS lift
FROM tags a JOIN tags b USING (subreddit, id) WHERE a.label < b.label
GROUP BY a.label, b.label, a.n, b.n, a.n_all HAVING count(*) >= 2"""

LABEL_MONTHLY_TREND = f"""
WITH tags AS (
  SELECT label, CAST(date_trunc('month', made_at) AS DATE) AS month_start,
    count(DISTINCT (subreddit, id)) OVER (PARTITION BY month_start) AS n_month
  FROM {_DATED_POSTS} JOIN {IMAGE_TAGS} USING (subreddit, id)),
months AS (SELECT label, month_start, n_month, count(*) AS n_posts FROM tags GROUP BY ALL)
SELECT m.label, m.month_start, m.n_posts, m.n_posts / m.n_month AS share,
  coalesce(earlier.n_posts, 0) AS previous_posts
FROM months m LEFT JOIN months earlier
  ON m.label = earlier.label AND m.month_start = earlier.month_start + INTERVAL 1 MONTH"""

SIMILAR_COMMUNITIES = f"""
WITH profiles AS (
  SELECT subreddit, label, count(*) AS n,
    sqrt(sum(count(*) ** 2) OVER (PARTITION BY subreddit)) AS norm
  FROM {IMAGE_TAGS} GROUP BY subreddit, label),
cosines AS (
  SELECT a.subreddit, b.subreddit AS neighbour, sum(a.n * b.n) / (a.norm * b.norm) AS cosine,
    count(*) AS n_shared_labels
  FROM profiles a JOIN profiles b USING (label)
  WHERE a.subreddit <> b.subreddit AND b.subreddit IN (SELECT 'r/' || community FROM communities)
  GROUP BY a.subreddit, b.subreddit, a.norm, b.norm)
SELECT subreddit,
  CAST(row_number() OVER (PARTITION BY subreddit ORDER BY round(cosine, 9) DESC, neighbour) AS INT)
    AS neighbour_rank,
  neighbour, cosine, n_shared_labels
FROM cosines QUALIFY neighbour_rank <= 5"""

LABEL_GROUPS = f"""
WITH RECURSIVE tags AS {IMAGE_TAGS},
sizes AS (SELECT label, count(*) AS n_images FROM tags GROUP BY label),
pairs AS (SELECT * FROM ({LABEL_COOCCURRENCE}) WHERE 10 * n_both >= n_a + n_b - n_both),
links AS (SELECT unnest([label_a, label_b]) AS a, unnest([label_b, label_a]) AS b FROM pairs),
reached(label, other) AS (
  SELECT label, label FROM sizes UNION SELECT label, b FROM reached JOIN links ON other = a),
themes AS (
  SELECT reached.label, first(other ORDER BY n_images DESC, other) AS theme, count(*) AS theme_size
  FROM reached JOIN sizes ON other = sizes.label GROUP BY reached.label),
covered AS (
  SELECT theme, count(DISTINCT (subreddit, id)) AS theme_images
  FROM tags JOIN themes USING (label) GROUP BY theme)
SELECT label, n_images, theme, theme_size, theme_images
FROM sizes JOIN themes USING (label) JOIN covered USING (theme)"""

REPOSTED_IMAGES = f"""
SELECT subreddit, id, first(subreddit) OVER same AS original_subreddit,
  first(id) OVER same AS original_id, date_iso - first(date_iso) OVER same AS delay_seconds,
  upvotes - first(upvotes) OVER same AS upvote_gain, count(*) OVER (PARTITION BY bytes) AS n_posts
FROM {_DATED_POSTS} JOIN {readable_images(ARCHIVED, "id")} USING (id) WHERE type = 'extMedia'
WINDOW same AS (PARTITION BY bytes ORDER BY date_iso, subreddit, id)
QUALIFY row_number() OVER same > 1"""

# Find connected components by propagating the minimum node id to neighbours until convergence.
REPOST_FAMILIES = f"""
WITH RECURSIVE kept AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY subreddit, id) AS n
  FROM {MERGED_POSTS} WHERE type IN ('link', 'extMedia')),
stars AS (
  SELECT n, unnest([if(content <> '', min(n) OVER (PARTITION BY content), n),
                    if(title <> '', min(n) OVER (PARTITION BY title), n)]) AS hub
  FROM kept),
links AS MATERIALIZED (SELECT unnest([n, hub]) AS a, unnest([hub, n]) AS b FROM stars),
lowest(n, family) USING KEY (n) AS (
  SELECT n, n FROM kept
  UNION ALL
  SELECT b, min(sender.family) FROM lowest sender JOIN links ON sender.n = a
  JOIN recurring.lowest receiver ON receiver.n = b
  WHERE sender.family < receiver.family GROUP BY b)
SELECT subreddit, id, min_by(subreddit, n) OVER same AS family_subreddit,
  min_by(id, n) OVER same AS family_id, count(*) OVER same AS family_size,
  count(DISTINCT subreddit) OVER same AS n_communities
FROM kept JOIN lowest USING (n) WINDOW same AS (PARTITION BY family)"""

COMMUNITY_INFLUENCE = f"""
WITH RECURSIVE kept AS MATERIALIZED (
  SELECT subreddit,
    first(subreddit) OVER (PARTITION BY content ORDER BY date_iso, subreddit) AS origin
  FROM {_DATED_POSTS} WHERE type IN ('link', 'extMedia') AND content <> ''),
edges AS MATERIALIZED (
  SELECT subreddit, origin, count(*) AS weight,
    count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS part
  FROM kept WHERE subreddit <> origin GROUP BY subreddit, origin),
nodes AS MATERIALIZED (
  SELECT subreddit, count(*) OVER () AS n,
    subreddit NOT IN (SELECT subreddit FROM edges) AS dead_end
  FROM kept GROUP BY subreddit),
ranks(step, subreddit, n, dead_end, influence) AS (
  SELECT 0, subreddit, n, dead_end, 1 / n FROM nodes
  UNION ALL
  SELECT step + 1, subreddit, n, dead_end,
    0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, influence, 0)) OVER () / n)
  FROM ranks LEFT JOIN (
    SELECT origin, sum(influence * part) AS inflow FROM ranks JOIN edges USING (subreddit)
    GROUP BY origin) ON origin = subreddit
  WHERE step < 200)
SELECT subreddit,
  (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges WHERE origin = ranks.subreddit)
    AS n_reposted,
  influence
FROM ranks WHERE step = 200"""

EXACT_AUTHORS = """
SELECT subreddit, CAST(date_trunc('month', make_timestamp(date_iso * 1000000)) AS DATE) AS month,
  count(*) AS n_rows, count(DISTINCT author) AS n_authors
FROM posts WHERE subreddit IS NOT NULL AND author IS NOT NULL AND date_iso > 0
GROUP BY CUBE (subreddit, month)"""

LATEST_VOTES = (
    f"SELECT community, upvotes FROM {LATEST_SNAPSHOTS} WHERE upvotes IS NOT NULL"
)

APPROX_FREQUENT_TITLE_PHRASES = f"""
WITH titles AS (
  SELECT subreddit, id, count(*) OVER () AS n_titles, regexp_extract_all(title, '[A-Za-z0-9]+') AS w
  FROM {MERGED_POSTS} WHERE title IS NOT NULL),
phrases AS (
  SELECT DISTINCT subreddit, id, n_titles, lower(unnest(w) || ' ' || unnest(w[2:])) AS phrase
  FROM titles)
SELECT phrase, count(*) AS approx_posts, n_titles FROM phrases WHERE phrase IS NOT NULL
GROUP BY phrase, n_titles HAVING count(*) >= 0.002 * n_titles"""
