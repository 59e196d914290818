"""DuckDB reference implementations of the operators, used to build each query's reference SQL.

No job runs this SQL. It defines the expected job output without regard for scale, and the tests
compare the two. Each constant is a subquery over views named after the dataset's tables.
"""

from postlake.schemas import (
    POST_COLUMNS,
    POST_KEY,
    POST_NUMERIC_COLUMNS,
    POST_STRING_COLUMNS,
)

POST_SELECT_LIST = ", ".join(POST_COLUMNS)
IS_ROUTED = "type IN ('self', 'link', 'extMedia')"
HAS_KEY = "subreddit IS NOT NULL AND id IS NOT NULL"
SAFE_TITLE = "regexp_replace(title, '[^A-Za-z0-9_. -]', '_', 'g')"

SNAPSHOTS = """(
  WITH ruled AS (
    SELECT *, printf('%.12g', created) AS digits,
      CASE WHEN is_self AND selftext IS NOT NULL THEN 1
           WHEN is_self THEN 2
           WHEN url IS NULL THEN 7
           WHEN preview.images IS NOT NULL THEN 3
           WHEN media IS NOT NULL THEN 4
           WHEN regexp_matches(url, 'imgur|[.]jpg|[.]png') THEN 5
           ELSE 6 END AS rule_no
    FROM submissions)
  SELECT permalink, fetched_at, rule_no, title, num_comments,
    regexp_replace(subreddit_name_prefixed, '^r/', '') AS community,
    subreddit_name_prefixed AS subreddit, permalink AS link, ups AS upvotes,
    ruled.author.name AS author, CAST(trunc(created) AS BIGINT) AS date_iso,
    digits || CASE WHEN contains(digits, '.') THEN '' ELSE '.0' END AS created_text,
    md5(title || created_text) AS id,
    ['self', 'question', 'extMedia', 'extMedia', 'extMedia', 'link', 'none'][rule_no] AS type,
    [selftext, title, preview.images[1].source.url, url, url, url, NULL][rule_no] AS content,
    CASE WHEN pinned THEN 'pinned'
         WHEN rule_no = 3 AND preview.images[1].source IS NULL THEN 'no_preview'
         WHEN rule_no = 7 THEN 'no_content'
         WHEN ruled.author IS NULL THEN 'no_author'
         WHEN title IS NULL THEN 'no_title'
         WHEN created IS NULL THEN 'no_created' END AS drop_reason
  FROM ruled)"""

LATEST_SNAPSHOTS = f"""(
  SELECT * FROM {SNAPSHOTS}
  QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY fetched_at DESC) = 1)"""

RANKED_SNAPSHOTS = f"""(
  SELECT *, CAST(row_number() OVER (
    PARTITION BY community ORDER BY upvotes DESC NULLS LAST, permalink) AS INT) AS list_rank
  FROM {LATEST_SNAPSHOTS})"""

TOP_POSTS = (
    f"(SELECT * FROM {RANKED_SNAPSHOTS} WHERE list_rank <= 200 AND drop_reason IS NULL)"
)

_MAX_AGGREGATES = ", ".join(
    f"max({name}) AS {name}" for name in POST_COLUMNS if name not in POST_KEY
)
MERGED_POSTS = f"""(
  SELECT subreddit, id, {_MAX_AGGREGATES}, count(*) AS n_rows
  FROM posts WHERE {HAS_KEY} GROUP BY subreddit, id)"""


def _json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') THEN {text} END"


def _json_type(name: str) -> str:
    return f"coalesce(json_type(doc, '$.{name}'), 'NULL')"


def _json_string(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


# WELL_TYPED and TYPED_FIELDS expect a JSON column named ``doc``.
WELL_TYPED = " AND ".join(
    ["coalesce(json_type(doc), '') = 'OBJECT'"]
    + [f"{_json_type(name)} IN ('NULL', 'VARCHAR')" for name in POST_STRING_COLUMNS]
    + [
        f"({_json_type(name)} = 'NULL' OR {_json_type(name)} IN ('BIGINT', 'UBIGINT')"
        f" AND TRY_CAST({_json_string(name)} AS BIGINT) IS NOT NULL)"
        for name in POST_NUMERIC_COLUMNS
    ]
)
TYPED_FIELDS = ", ".join(
    f"TRY_CAST({_json_string(name)} AS {'BIGINT' if name in POST_NUMERIC_COLUMNS else 'VARCHAR'}) AS {name}"
    for name in POST_COLUMNS
)

PARSED_LINES = f"""(
  WITH objects AS (SELECT *, {_json_object("line_text")} AS doc FROM post_lines),
  checked AS (SELECT * REPLACE (CASE WHEN {WELL_TYPED} THEN doc END AS doc) FROM objects)
  SELECT file_name, line_no, line_text, {TYPED_FIELDS},
    CASE WHEN doc IS NOT NULL THEN 'well_formed'
         WHEN regexp_full_match(line_text, '[ \\t]*') THEN 'blank'
         ELSE 'malformed' END AS state
  FROM checked)"""

ACCEPTED_POSTS = f"""(
  SELECT * FROM {PARSED_LINES}
  QUALIFY NOT bool_or(state = 'malformed') OVER (PARTITION BY file_name) AND {IS_ROUTED})"""

_WHOLE_NUMBERS = " AND ".join(
    f"({_json_type(name)} = 'NULL' OR coalesce(TRY_CAST({_json_string(name)} AS DOUBLE)"
    f" = TRY_CAST({_json_string(name)} AS INT), false))"
    for name in POST_NUMERIC_COLUMNS
)
_NESTED_TEXT = " OR ".join(
    f"{_json_type(name)} IN ('OBJECT', 'ARRAY')" for name in POST_STRING_COLUMNS
)
_COERCED_FIELDS = ", ".join(
    [
        f"coalesce(TRY_CAST({_json_string(name)} AS BIGINT), 0) AS {name}"
        for name in POST_NUMERIC_COLUMNS
    ]
    + [f"{_json_string(name)} AS {name}" for name in POST_STRING_COLUMNS]
)
PARSED_DELIVERIES = f"""(
  SELECT message_id, published_at, payload, {_COERCED_FIELDS},
    CASE WHEN regexp_full_match(payload, '[ \\t]*') THEN 'empty'
         WHEN doc IS NULL THEN 'not_object'
         WHEN NOT ({_WHOLE_NUMBERS}) THEN 'bad_number'
         WHEN {_NESTED_TEXT} THEN 'bad_text' END AS reason
  FROM (SELECT *, {_json_object("payload")} AS doc FROM topic_messages))"""

VALID_MESSAGES = f"(SELECT DISTINCT * FROM {PARSED_DELIVERIES} WHERE reason IS NULL)"

FETCHED = (
    "(SELECT url, body FROM url_responses WHERE http_status = 200 AND body IS NOT NULL)"
)

ARCHIVED = """(
  SELECT file_path, body, substr(file_path, 8, length(file_path) - 11) AS id
  FROM image_files WHERE file_path LIKE 'images/%.jpg')"""

IMAGE_TAGS = """(
  SELECT subreddit, id, lower(description) AS label, max(score) AS score
  FROM image_labels WHERE subreddit IS NOT NULL AND description <> '' GROUP BY ALL)"""


def readable_images(source: str, key: str) -> str:
    """Select the key, hex bytes, dimensions and pixel offset of each decodable ``body``."""
    return f"""(
  WITH headers AS (
    SELECT {key}, hex(body) AS bytes, regexp_extract(
      bytes, '^(50360A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A)', ['whole', 'w', 'h']) AS header
    FROM {source})
  SELECT {key}, bytes, length(header.whole) // 2 AS start,
    TRY_CAST(decode(unhex(header.w)) AS INT) AS width,
    TRY_CAST(decode(unhex(header.h)) AS INT) AS height
  FROM headers
  WHERE width >= 2 AND height >= 2 AND length(bytes) // 2 = start + 3::HUGEINT * width * height)"""


def model_scores(source: str, key: str, model: str) -> str:
    """Select the score of every model label for each decodable ``body``."""
    return f"""(
  WITH samples AS (
    SELECT {key}, width, height, unnest(range(3 * width * height)) AS i,
      unnest(regexp_extract_all(substr(bytes, 2 * start + 1), '..')) AS sample
    FROM {readable_images(source, key)}),
  features AS (
    SELECT {key}, avg(CAST('0x' || sample AS INT)) / 255 AS feature,
      1 + i % 3 + 3 * (i // 3 % width >= (width + 1) // 2)::INT
        + 6 * (i // 3 // width >= (height + 1) // 2)::INT AS feature_no
    FROM samples GROUP BY ALL)
  SELECT {key}, label_no, description, 1 / (1 + exp(-bias - list_dot_product(weights, f))) AS score
  FROM (SELECT {key}, '{model}' AS model_name, list(feature ORDER BY feature_no) AS f
        FROM features GROUP BY {key})
  JOIN image_models USING (model_name))"""


def detected_labels(source: str, key: str) -> str:
    """Select the labels that the label model detects in each ``body``."""
    return f"""(
  SELECT {key}, description AS given_name, coalesce(description, '') AS description, score,
    score / sum(score) OVER (PARTITION BY {key}) AS topicality,
    CAST(row_number() OVER (PARTITION BY {key} ORDER BY score DESC, label_no) AS INT) AS position
  FROM {model_scores(source, key, "general")} WHERE score >= 0.5)"""


def predictions(model: str) -> str:
    """Select a custom model's highest-scoring label for each decodable stored image."""
    return f"""(
  SELECT file_path, coalesce(description, '') AS predicted, score
  FROM {model_scores("image_files", "file_path", model)}
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY score DESC, label_no) = 1)"""


MANIFEST_STATES = f"""(
  WITH parsed AS (
    SELECT *, line_text LIKE 'store://%' AND len(string_split(line_text, '|')) = 2 AS well_formed,
      CASE WHEN well_formed THEN substr(split_part(line_text, '|', 1), 9) END AS file_path,
      CASE WHEN well_formed THEN nullif(lower(trim(split_part(line_text, '|', 2), ' ')), '')
      END AS label
    FROM manifest_lines WHERE trim(line_text, ' ') <> '')
  SELECT file_name, line_no, file_path, label,
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN file_path NOT IN (SELECT file_path FROM image_files) THEN 'missing'
         WHEN width IS NULL THEN 'unreadable'
         WHEN count(DISTINCT label) OVER (PARTITION BY file_path) > 1 THEN 'conflict'
         WHEN label IS NULL THEN 'unlabelled'
         ELSE 'ok' END AS state
  FROM parsed LEFT JOIN {readable_images("image_files", "file_path")} USING (file_path))"""
