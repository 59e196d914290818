"""DuckDB reference queries that give the expected results of batch jobs and steps in tests."""

from postlake.operators.sql import (
    ACCEPTED_POSTS,
    ARCHIVED,
    FETCHED,
    HAS_KEY,
    LATEST_SNAPSHOTS,
    MANIFEST_STATES,
    MERGED_POSTS,
    PARSED_LINES,
    POST_SELECT_LIST,
    RANKED_SNAPSHOTS,
    IS_ROUTED,
    SAFE_TITLE,
    SNAPSHOTS,
    TOP_POSTS,
    TYPED_FIELDS,
    VALID_MESSAGES,
    WELL_TYPED,
    detected_labels,
    readable_images,
    predictions,
)

HARVEST = f"SELECT community, {POST_SELECT_LIST} FROM {TOP_POSTS}"

HARVEST_JSON_ARRAYS = f"""
SELECT community,
  CAST(count(link) OVER (PARTITION BY community ORDER BY list_rank) AS INT) AS position, {POST_SELECT_LIST}
FROM communities LEFT JOIN {TOP_POSTS} USING (community)"""

HARVEST_DAILY_RUNS = f"""
WITH latest AS (
  SELECT *, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS run_date FROM {SNAPSHOTS}
  QUALIFY row_number() OVER (PARTITION BY run_date, permalink ORDER BY fetched_at DESC) = 1)
SELECT run_date, CAST(row_number() OVER (
  PARTITION BY run_date, community ORDER BY upvotes DESC NULLS LAST, link) AS INT) AS list_rank,
  {POST_SELECT_LIST}
FROM latest QUALIFY list_rank <= 200 AND drop_reason IS NULL"""

HARVEST_NEW_POSTS = f"""
SELECT {POST_SELECT_LIST} FROM {TOP_POSTS} ANTI JOIN posts USING (subreddit, id)
QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY link) = 1"""

CLASSIFY_SUBMISSIONS = f"""
SELECT permalink, fetched_at, rule_no, type, content, drop_reason FROM {SNAPSHOTS}"""

CONVERT_SUBMISSIONS = (
    f"SELECT {POST_SELECT_LIST} FROM {LATEST_SNAPSHOTS} WHERE drop_reason IS NULL"
)

HARVEST_FUNNEL = f"""
WITH seen AS (SELECT community, count(*) AS n FROM {SNAPSHOTS} GROUP BY community),
ranked AS (
  SELECT *, list_rank <= 200 AS taken, taken AND drop_reason IS NULL AS kept
  FROM {RANKED_SNAPSHOTS})
SELECT community, crawl_images IS NOT NULL AS listed, coalesce(n, 0) AS n_rows,
  count(permalink) AS n_submissions,
  count(*) FILTER (NOT taken) AS n_below_cut,
  count(*) FILTER (taken AND drop_reason = 'pinned') AS n_pinned,
  count(*) FILTER (taken AND drop_reason <> 'pinned') AS n_unusable,
  count(*) FILTER (kept AND type = 'question') AS n_questions,
  count(*) FILTER (kept AND type <> 'question') AS n_loaded,
  count(content) FILTER (kept AND type = 'extMedia') AS n_images
FROM (SELECT * FROM seen JOIN ranked USING (community)) FULL JOIN communities USING (community)
GROUP BY ALL"""

SUBMISSION_HISTORY = """
WITH sightings AS (SELECT DISTINCT permalink, fetched_at, ups, num_comments FROM submissions),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY permalink ORDER BY fetched_at)
    - row_number() OVER (PARTITION BY permalink, ups, num_comments ORDER BY fetched_at) AS island
  FROM sightings),
versions AS (
  SELECT permalink, ups, num_comments, island, min(fetched_at) AS valid_from, count(*) AS n
  FROM islands GROUP BY ALL)
SELECT permalink, valid_from, lead(valid_from) OVER in_time AS valid_to, ups, num_comments,
  n AS n_sightings, ups - lag(ups) OVER in_time AS ups_change
FROM versions WINDOW in_time AS (PARTITION BY permalink ORDER BY valid_from)"""

ENRICH_TO_TABLES = f"""
WITH loaded AS {ACCEPTED_POSTS},
media AS (
  SELECT id, subreddit, content AS url FROM loaded WHERE type = 'extMedia' AND id IS NOT NULL)
SELECT 'post' AS kind, {POST_SELECT_LIST} FROM loaded
UNION ALL BY NAME
SELECT 'label' AS kind, id, subreddit, description, score, topicality
FROM media JOIN {detected_labels(FETCHED, "url")} USING (url)"""

ENRICH_TO_FILES = f"""{ENRICH_TO_TABLES}
UNION ALL BY NAME
SELECT DISTINCT 'image' AS kind, id FROM media JOIN {FETCHED} USING (url)"""

HARVEST_THEN_ENRICH = f"""
WITH loaded AS (
  SELECT *, CASE WHEN type = 'extMedia' THEN content END AS url FROM {TOP_POSTS} WHERE {IS_ROUTED}),
answers AS (
  SELECT url, max(position) AS n_labels, min_by(description, position) AS top_label
  FROM {detected_labels(FETCHED, "url")} GROUP BY url)
SELECT link, id, subreddit, type,
  CASE WHEN url IS NULL THEN 'none' WHEN body IS NULL THEN 'failed'
       WHEN width IS NULL THEN 'unreadable' ELSE 'scored' END AS image_state,
  coalesce(n_labels, 0) AS n_labels, top_label
FROM loaded LEFT JOIN {FETCHED} USING (url) LEFT JOIN {readable_images(FETCHED, "url")} USING (url)
LEFT JOIN answers USING (url)"""

VALIDATE_POST_FILES = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (state = 'blank') AS n_blank,
  count(*) FILTER (state = 'malformed') AS n_malformed,
  min(line_no) FILTER (state = 'malformed') AS first_bad_line,
  count(*) FILTER ({IS_ROUTED}) AS n_routed,
  n_lines - n_blank - n_malformed - n_routed AS n_unrouted,
  count(content) FILTER (type = 'extMedia') AS n_images, n_malformed = 0 AS accepted
FROM {PARSED_LINES} GROUP BY file_name"""

LOAD_POST_FILES_LENIENT = f"""
WITH lines AS {PARSED_LINES}
SELECT file_name, line_no, 'loaded' AS outcome, {POST_SELECT_LIST} FROM lines WHERE {IS_ROUTED}
UNION ALL BY NAME
SELECT file_name, line_no, if(state = 'malformed', state, 'unrouted') AS outcome,
  line_text AS raw_line
FROM lines WHERE state <> 'blank' AND ({IS_ROUTED}) IS NOT TRUE"""

# Mask escapes and string contents, preserving offsets, before locating the array boundaries.
RECOVER_ARRAY_FILES = f"""
WITH masked AS (
  SELECT *, array_to_string(list_transform(
    string_split(regexp_replace(file_text, '\\\\.', '__', 'gs'), '"'),
    lambda part, i: if(i % 2 = 0, repeat('_', length(part)), part)), '"') AS mask
  FROM array_files),
pieces AS (
  SELECT file_name, file_text, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
  FROM (SELECT *, string_split(regexp_replace(mask, '\\](\\s*)\\[', ']\\1<cut>[', 'g'), '<cut>')
        AS parts FROM masked)),
arrays AS (
  SELECT file_name, substr(file_text, CAST(1 - length(part) + sum(length(part)) OVER (
    PARTITION BY file_name ORDER BY part_no) AS BIGINT), length(part)) AS text
  FROM pieces),
elements AS (
  SELECT file_name, unnest(json_extract(
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*\\[') THEN text ELSE '[0]' END,
    '$[*]')) AS doc
  FROM arrays),
good AS (
  SELECT file_name, {TYPED_FIELDS} FROM elements
  QUALIFY bool_and({WELL_TYPED}) OVER (PARTITION BY file_name))
SELECT {POST_SELECT_LIST}, count(*) AS n_copies, min(file_name) AS first_file FROM good GROUP BY ALL"""

REPUBLISH_LOST_POSTS = f"""
SELECT {POST_SELECT_LIST} FROM {PARSED_LINES} ANTI JOIN {VALID_MESSAGES} USING (subreddit, id)
WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY file_name DESC, line_no DESC) = 1"""

COMPACT_POSTS = f"SELECT {POST_SELECT_LIST}, n_rows FROM {MERGED_POSTS}"

MERGE_POST_FILES = f"""
WITH stored AS (SELECT {POST_SELECT_LIST} FROM {MERGED_POSTS}),
changes AS (
  SELECT {POST_SELECT_LIST} FROM {PARSED_LINES} WHERE {IS_ROUTED} AND {HAS_KEY}
  QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY file_name DESC, line_no DESC) = 1),
different AS (SELECT * FROM changes EXCEPT SELECT * FROM stored)
SELECT *, 'inserted' AS merge_action FROM different ANTI JOIN stored USING (subreddit, id)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN stored USING (subreddit, id)
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN different USING (subreddit, id)"""

EXPORT_POSTS_DELIMITED = """
SELECT concat(subreddit) AS subreddit, concat(type) AS type, concat(title) AS title, upvotes,
  num_comments, concat(content) AS content, concat(author) AS author, date_iso AS date
FROM posts"""

POST_DIGEST = """
SELECT id, concat(title, ', upvotes: ', upvotes, ', date: ',
  strftime(make_timestamp(date_iso * 1000000), '%Y-%m-%d %H:%M:%S'),
  ', link: ', link, ', content: ', content) AS digest
FROM posts"""

_PAGE_ORDER = (
    "date_iso NULLS FIRST, id NULLS FIRST, title NULLS FIRST, upvotes NULLS FIRST"
)
GROUP_BY_COMMUNITY = f"""
SELECT subreddit, CAST((place + 199) // 200 AS INT) AS page_no, CAST(count(*) AS INT) AS n_entries,
  list(struct_pack(date_iso, id, title, upvotes) ORDER BY place) AS entries
FROM (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY {_PAGE_ORDER}) AS place
      FROM posts WHERE {IS_ROUTED})
GROUP BY subreddit, page_no"""

FETCH_IMAGES = f"""
SELECT url, n_posts,
  CASE WHEN http_status IS NULL THEN 'unreachable' WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL THEN 'no_body' ELSE 'ok' END AS outcome,
  http_status, CASE WHEN http_status = 200 THEN octet_length(body) END AS n_bytes,
  CASE WHEN http_status = 200 THEN md5(body) END AS body_md5
FROM (SELECT content AS url, count(*) AS n_posts FROM ({CONVERT_SUBMISSIONS})
      WHERE type = 'extMedia' AND content IS NOT NULL GROUP BY content)
LEFT JOIN url_responses USING (url)"""

STORED_MEDIA_URLS = """
SELECT content AS url, count(*) AS n_posts FROM posts
WHERE type = 'extMedia' AND content IS NOT NULL GROUP BY content"""

ARCHIVE_NEW_IMAGES = f"""
WITH wanted AS (
  SELECT id, 'images/' || id || '.jpg' AS file_path, min(url) AS new_url,
    min_by(body, url) AS new_body
  FROM {PARSED_LINES} LEFT JOIN {FETCHED} ON content = url
  WHERE type = 'extMedia' AND id IS NOT NULL AND content IS NOT NULL GROUP BY id)
SELECT id, file_path,
  CASE WHEN body IS NOT NULL THEN 'present' WHEN new_url IS NOT NULL THEN 'stored'
       ELSE 'failed' END AS outcome,
  CASE WHEN body IS NULL THEN new_url END AS url,
  octet_length(coalesce(body, new_body)) AS n_bytes, md5(coalesce(body, new_body)) AS body_md5
FROM wanted LEFT JOIN image_files USING (file_path)"""

PREDICT = f"""
SELECT file_path, predicted AS label, score
FROM image_files LEFT JOIN {predictions("custom_v2")} USING (file_path)"""

LABEL_ARCHIVE = f"""
SELECT id, position, description, score, topicality FROM {detected_labels(ARCHIVED, "id")}"""

BACKFILL_MISSING_LABELS = f"""
SELECT id, subreddit, description, score, topicality
FROM (SELECT subreddit, id FROM posts WHERE type = 'extMedia' AND {HAS_KEY}
      EXCEPT SELECT subreddit, id FROM image_labels)
JOIN {detected_labels(ARCHIVED, "id")} USING (id)"""

COMPARE_LABEL_SOURCES = f"""
WITH stored AS (
  SELECT DISTINCT id, lower(description) AS label, 1 AS in_table
  FROM image_labels SEMI JOIN {readable_images(ARCHIVED, "id")} USING (id) WHERE description <> ''),
guessed AS (
  SELECT DISTINCT id, lower(description) AS label, 1 AS by_model
  FROM {detected_labels(ARCHIVED, "id")} SEMI JOIN stored USING (id) WHERE description <> '')
SELECT label, count(in_table) AS n_stored, count(by_model) AS n_model,
  count(in_table + by_model) AS n_both, n_both / count(*) AS agreement
FROM stored FULL JOIN guessed USING (id, label) GROUP BY label"""

TRAINSET = f"""
WITH stored AS (
  SELECT community, community || '/' || left(id || '_' || {SAFE_TITLE}, 200) AS path,
    first(body) OVER (PARTITION BY path ORDER BY link) AS kept
  FROM {TOP_POSTS} JOIN communities USING (community) JOIN {FETCHED} ON content = url
  WHERE crawl_images AND type = 'extMedia')
SELECT community, 'store://training/' || path || '|' AS line_text, octet_length(kept) AS n_bytes,
  md5(kept) AS body_md5
FROM stored"""

VALIDATE_MANIFESTS = f"SELECT * FROM {MANIFEST_STATES}"

PREFILL_MANIFEST_LABELS = f"""
WITH filled AS (
  SELECT file_name, line_no, predicted, score
  FROM {MANIFEST_STATES} JOIN {predictions("custom_v2")} USING (file_path)
  WHERE state = 'unlabelled')
SELECT file_name, line_no,
  coalesce(split_part(line_text, '|', 1) || '|' || predicted, line_text) AS line_text,
  predicted IS NOT NULL AS prefilled, score
FROM manifest_lines LEFT JOIN filled USING (file_name, line_no)"""

EVALUATE_CUSTOM_MODELS = f"""
WITH judged AS (
  SELECT * FROM (SELECT DISTINCT file_path, label FROM {MANIFEST_STATES} WHERE state = 'ok')
  JOIN (SELECT 'custom_v1' AS model_name, * FROM {predictions("custom_v1")}
        UNION ALL SELECT 'custom_v2', * FROM {predictions("custom_v2")}) USING (file_path)),
given AS (
  SELECT model_name, label, count(*) AS n_given, count(*) FILTER (label = predicted) AS n_right
  FROM judged GROUP BY ALL),
guessed AS (SELECT model_name, predicted AS label, count(*) AS n_guessed FROM judged GROUP BY ALL)
SELECT model_name, label, coalesce(n_given, 0) AS n_true, coalesce(n_guessed, 0) AS n_predicted,
  coalesce(n_right, 0) AS n_correct, n_correct / n_guessed AS label_precision,
  n_correct / n_given AS label_recall
FROM given FULL JOIN guessed USING (model_name, label)"""

SCAN_SUBMISSIONS = """
SELECT community, permalink, fetched_at, title, subreddit_name_prefixed, author.name AS author, ups,
  created, num_comments, pinned, is_self, selftext, url, media,
  CAST(len(preview.images) AS INT) AS n_preview_images
FROM submissions
JOIN communities ON regexp_replace(subreddit_name_prefixed, '^r/', '') = community"""

SCAN_POSTS_JSONL = f"SELECT file_name, {POST_SELECT_LIST} FROM {PARSED_LINES} WHERE state = 'well_formed'"

TOP_PER_COMMUNITY = f"""
SELECT community, list_rank, permalink, upvotes AS ups, drop_reason
FROM {RANKED_SNAPSHOTS} WHERE list_rank <= 200"""

DROP_PINNED = f"""
SELECT permalink, fetched_at, type, drop_reason FROM {SNAPSHOTS}
WHERE drop_reason IS DISTINCT FROM 'pinned'"""

DROP_UNUSABLE = (
    f"SELECT permalink, fetched_at, type FROM {SNAPSHOTS} WHERE drop_reason IS NULL"
)

PROJECT_POSTS = (
    f"SELECT fetched_at, {POST_SELECT_LIST} FROM {SNAPSHOTS} WHERE drop_reason IS NULL"
)

UNION_COMMUNITIES = f"{HARVEST} SEMI JOIN communities USING (community)"

POST_ID = f"SELECT permalink, created_text, id FROM {SNAPSHOTS}"

EPOCH_SECONDS = """
SELECT permalink, created, CAST(trunc(created) AS BIGINT) AS date_iso FROM submissions"""

PREVIEW_URL = (
    "SELECT permalink, preview.images[1].source.url AS preview_url FROM submissions"
)

IS_IMAGE_URL = """
SELECT permalink, url, regexp_matches(url, 'imgur|[.]jpg|[.]png') AS is_image FROM submissions"""

ROUTE_POSTS = f"""
SELECT *, CASE WHEN type = 'extMedia' THEN content END AS image FROM posts WHERE {IS_ROUTED}"""

FILTER_WITH_IMAGE = (
    f"SELECT id, subreddit, image FROM ({ROUTE_POSTS}) WHERE image IS NOT NULL"
)

UNWRAP_POSTS = f"SELECT * FROM posts WHERE {IS_ROUTED}"

FILTER_MEDIA_POSTS = "SELECT * FROM posts WHERE type = 'extMedia'"

SAFE_FILENAME = f"SELECT id, title, {SAFE_TITLE} AS safe_title FROM posts"

IMAGE_KEYS = f"""
SELECT subreddit, id, title, 'images/' || id || '.jpg' AS archive_key, {SAFE_TITLE} AS safe_title,
  regexp_replace(subreddit, '^r/', '') || '/' || safe_title AS training_key,
  'store://training/' || training_key AS manifest_uri
FROM posts WHERE type = 'extMedia'"""

WRITE_COMMUNITY_JSONL = (
    "SELECT *, regexp_replace(subreddit, '^r/', '') AS community FROM posts"
)

WRITE_RESULTS_JSONL = """
SELECT 'post' AS kind, * FROM posts UNION ALL BY NAME SELECT 'label' AS kind, * FROM image_labels"""

APPEND_POSTS_TABLE = "SELECT * FROM posts"

APPEND_LABELS_TABLE = "SELECT * FROM image_labels"

PUBLISH_POSTS = "SELECT * FROM posts"

ARCHIVE_IMAGES = f"""
SELECT DISTINCT 'images/' || id || '.jpg' AS file_path
FROM {PARSED_LINES} JOIN {FETCHED} ON content = url WHERE type = 'extMedia' AND id IS NOT NULL"""

WRITE_TRAINING_MANIFEST = """
SELECT regexp_extract(file_path, '^training/(.*)/', 1) || '.csv' AS file_name,
  row_number() OVER (PARTITION BY file_name ORDER BY file_path || '|') AS line_no,
  'store://' || file_path || '|' AS line_text
FROM image_files WHERE file_path LIKE 'training/%'"""

DETECT_LABELS = f"""
WITH answers AS (
  SELECT *, max(position) OVER (PARTITION BY file_path) AS n
  FROM {detected_labels("image_files", "file_path")} QUALIFY position = 1)
SELECT file_path, CASE WHEN width IS NOT NULL THEN coalesce(n, 0) END AS n_labels,
  given_name AS top_description, score AS top_score
FROM image_files LEFT JOIN {readable_images("image_files", "file_path")} USING (file_path)
LEFT JOIN answers USING (file_path)"""

EXPLODE_LABELS = f"""
SELECT file_path, position, description, score, topicality
FROM {detected_labels("image_files", "file_path")}"""

PURGE_DELETED_POSTS = f"""
WITH withdrawn AS (
  SELECT permalink AS link FROM submissions
  GROUP BY permalink HAVING arg_max(author IS NULL, fetched_at)),
removed AS (SELECT * FROM posts SEMI JOIN withdrawn USING (link)),
remaining AS (SELECT * FROM posts ANTI JOIN withdrawn USING (link)),
freed_ids AS (SELECT id FROM removed EXCEPT SELECT id FROM remaining),
freed_keys AS (SELECT subreddit, id FROM removed EXCEPT SELECT subreddit, id FROM remaining),
judged AS (
  SELECT 'posts' AS store, id, true AS goes FROM removed
  UNION ALL SELECT 'posts', id, false FROM remaining
  UNION ALL SELECT 'labels', id, EXISTS (FROM freed_ids f WHERE f.id = l.id)
    OR EXISTS (FROM freed_keys f WHERE f.id = l.id AND f.subreddit = l.subreddit)
    FROM image_labels l
  UNION ALL SELECT 'archive', id, EXISTS (FROM freed_ids f WHERE f.id = a.id) FROM {ARCHIVED} a)
SELECT store, id, count(*) FILTER (goes) AS n_removed, count(*) FILTER (NOT goes) AS n_left
FROM judged GROUP BY ALL"""
