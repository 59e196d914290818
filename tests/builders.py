"""Builders for test rows, images and datasets. All data, including malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.schemas import POST_COLUMNS
from postlake.sources.datasets import TABLES

START = datetime(2024, 7, 1, tzinfo=UTC)

COMMUNITIES = [
    {"community": name, "crawl_images": name != "007"}
    for name in ("pics", "_odd", "é b+c", "007", "mute")
]
SUBREDDITS = ["r/pics"] * 8 + [
    "r/Pics",
    "pics",
    "r/_odd",
    "r/é b+c",
    "r/007",
    "r/r/x%41",
    "r/",
]
TEXTS = [
    "",
    " outer spaces ",
    'a "quoted" | piped \\ title][',
    "two\r\nlines\rand\nmore\t",
    "null",
    "#Same Old same old",
    "same OLD \u212a\u0130 story",
    "\uffee before 😀 by code point",
    "😀 after \uffee by code point",
    "cafe\u0301 :12: {x}",
    "long " * 7000,
]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the first crawl day."""
    return START + timedelta(seconds=seconds)


def picture(seed: int, width: int = 4, height: int = 3) -> bytes:
    """Return a binary PPM image with random pixels."""
    return b"P6\n%d %d\n255\n" % (width, height) + random.Random(seed).randbytes(
        3 * width * height
    )


UNREADABLE_BODIES = [
    b"",
    b"<html>\n\n\n\xff</html>",
    picture(0)[:-1],
    picture(0) + b"\n",
    picture(0, width=1),
    b"P6\n2 2\n255",
    b"P6\n2 2\n254\n" + bytes(12),
    b"P6\n99999999999 99999999999\n255\n",
]


def make_submission(**overrides) -> dict:
    """Return a snapshot of a default link submission, with optional field overrides."""
    return {
        "permalink": "/p/1",
        "fetched_at": START,
        "title": "Hello",
        "subreddit_name_prefixed": "r/pics",
        "author": {"name": "u1"},
        "ups": 10,
        "created": 1535000000.0,
        "num_comments": 2,
        "pinned": False,
        "is_self": False,
        "selftext": "",
        "url": "https://a.example/x",
    } | overrides


def post(**overrides) -> dict:
    """Return a default link post, with optional field overrides."""
    values = (
        1710000000,
        "u1",
        "link",
        "Hello",
        "r/pics",
        "https://a.example",
        "/p/1",
        2,
        10,
        "a",
    )
    return dict(zip(POST_COLUMNS, values)) | overrides


def make_delivery(message_id: int, seconds: float = 0, **overrides) -> dict:
    """Return a message delivery with a post as its JSON payload."""
    payload = json.dumps(post(**overrides))
    return {
        "message_id": message_id,
        "published_at": timestamp_at(seconds),
        "payload": payload,
    }


def make_file_lines(files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line of the given text files."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_model_rows() -> list[dict]:
    """Return rows for three small models, each with a null label and two labels that always tie."""
    rng = np.random.default_rng(0)
    rows = []
    for name in ("general", "custom_v1", "custom_v2"):
        weights = rng.normal(scale=3, size=(3, 12))[[0, 1, 1, 2]]
        for index, label in enumerate(("sea", "sky", "also sky", None)):
            values = (
                name,
                index + 1,
                label,
                -weights[index].sum() / 2,
                list(weights[index]),
            )
            rows.append(dict(zip(TABLES["image_models"].names, values)))
    return rows[::-1]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Return rows as an Arrow table with the named table's schema; missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return rows as a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files under ``root``, creating parent directories as needed."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_files(root: Path) -> dict[str, bytes]:
    """Return file contents under ``root``, keyed by relative path, skipping archive index files."""
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and path.parent.name != "_index"
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate every table from small pools of edge-case values, so duplicate keys are common."""
    rng = random.Random(seed)
    choice = rng.choice
    ids = [f"{index:02x}" for index in range(40)] + [
        "",
        "..",
        "a/b",
        "a%2Fb",
        "é +:",
        "_x",
    ]
    urls = [f"https://Img{index % 3}.example/{index}.jpg" for index in range(40)]
    urls += [
        "",
        "no-scheme.png",
        "http://:80/imgur",
        "https://a.example:8080?x",
        "null",
    ]
    counts = [None, -3, 0, 1, 1, 2, 5, 40, 2**31 - 1, 2**31]
    dates = [None, -5, 0, 1, 1709251199, 1709251200, 1710047000, 1714521600, 1717200000]
    fractions = [0, 0, 0.005, 0.125, 0.375, 0.5, 9.999]
    statuses = [None, 404] + [200] * 8
    bodies = UNREADABLE_BODIES + [picture(n, 2 + n % 4, 2 + n % 3) for n in range(20)]
    bodies.append(picture(3, 2, 2).replace(b"2 2", b"02 002"))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def random_snapshot(index: int, seconds: float) -> dict:
        first_image = choice(
            [None, {}, {"source": {}}] + [{"source": {"url": choice(urls)}}] * 5
        )
        return make_submission(
            permalink=f"/p/{index}",
            fetched_at=timestamp_at(seconds),
            title=choice([None, *TEXTS]),
            subreddit_name_prefixed=choice(SUBREDDITS),
            author=choice([None, {}] + [{"name": "u1"}] * 8),
            ups=choice(counts),
            created=choice([None] + [1710000000 + fraction for fraction in fractions]),
            num_comments=choice([None, 1, 1, 1]),
            pinned=choice([None, True] + [False] * 8),
            is_self=choice([None, True, False, False]),
            selftext=choice([None, None, *TEXTS[:4]]),
            url=choice([None, None, "https://a.example/x.JPG", *urls]),
            media=choice([None, None, None, "{}"]),
            preview=choice(
                [None, None, {}, {"images": []}, {"images": [first_image, {}]}]
            ),
        )

    def random_post() -> dict:
        return post(
            date_iso=choice(dates),
            author=choice([None, "", "u1", "U1", "é", *ids[:12]]),
            type=choice(
                [None, "extmedia", "question", "self", "link"] + ["extMedia"] * 12
            ),
            title=choice([None, *TEXTS, *ids]),
            subreddit=choice([None, "", *SUBREDDITS]),
            content=choice([None, *urls]),
            link=choice([None, "/p/1", "/p/2", "/p/3"]),
            num_comments=choice(counts),
            upvotes=choice(counts),
            id=choice([None, *ids]),
        )

    def random_json() -> str:
        fields = [
            (name, value)
            for name, value in random_post().items()
            if rng.random() < 0.95
        ]
        fields += choice(
            [[], [], [("ID", 1)], [("flair", {"id": [1, {"title": 2.5}]})]]
        )
        return json.dumps(
            dict(rng.sample(fields, len(fields))), ensure_ascii=choice([0, 1])
        )

    malformed = [
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"id":"a',
        "{'id':'a'}",
        "words",
    ]
    mistyped = [
        json.dumps(post(**{name: value}))
        for name in ("upvotes", "title")
        for value in ("12", 12.0, 1.5, "many", "", True, [], {"a": 1}, 2**63)
    ]
    empty_records = ["", " \t", "{}", " {} "]
    file_names = [
        "b/pics.json",
        "b/Pics.json",
        "_b/.x.json",
        "b/é +%41:[1].json",
        "plain.gz",
    ]
    post_files = {
        name: [random_json() for _ in range(30)] + empty_records for name in file_names
    }
    post_files |= {
        f"bad/{n}.json": [random_json(), text]
        for n, text in enumerate(malformed + mistyped)
    }
    post_files["b/blank.json"] = [""]

    elements = [random_json() for _ in range(12)]
    arrays = ["[]"] + [f"[{', '.join(rng.choices(elements, k=4))}]" for _ in range(6)]
    separators = ("", "", "\r\n", ",")
    array_texts = arrays + [
        f" {choice(arrays)}{sep}{choice(arrays)}\n" for sep in separators
    ]
    array_texts += [
        "",
        " ",
        "{}",
        "[{}]",
        "[null]",
        "[[]]",
        "[]]",
        arrays[1] + arrays[2][:-1],
    ]
    array_texts += [f"{arrays[1]}[{text}]" for text in mistyped]

    payloads = (
        [random_json() for _ in range(300)] + malformed + mistyped + empty_records
    )
    payloads += [
        json.dumps(post(id=f"more{n}", upvotes=choice(counts[1:8]))) for n in range(220)
    ]
    time_offsets = [
        0,
        1,
        600,
        1200,
        1800.000001,
        3599.999999,
        3600,
        86399,
        86400,
        500_000,
    ]

    training_names = ("_a", ".b", " c ", "A", *map(str, range(30)))
    training_paths = [f"training/b/pics/{name}" for name in training_names]
    paths = (
        [f"images/{name}.jpg" for name in ids[3:]]
        + training_paths
        + ["images/x.png", "top"]
    )
    manifest_texts = [
        "",
        "  ",
        "\t",
        "store://|",
        "store://top",
        "store://top|a|b",
        "x://top|a",
    ]
    manifest_texts += [
        f"store://{choice([*training_paths, 'gone'])}|{choice(['', ' ', 'sea', ' Sea ', 'sky', 'ÉTÉ'])}"
        for _ in range(70)
    ]
    descriptions = [
        "",
        "sea",
        "Sea",
        " sea",
        "sky",
        "été",
        "ÉTÉ",
        "😀",
        "\uffee",
        *ids[:30],
    ]

    return {
        "communities": COMMUNITIES,
        "image_models": make_model_rows(),
        "submissions": add_duplicates(
            [
                random_snapshot(n, s)
                for n in range(420)
                for s in rng.sample(time_offsets, 1 + n % 3)
            ]
            + [
                random_snapshot(999, 700 * n) | {"ups": choice([None, 1, 1, 1])}
                for n in range(90)
            ]
        ),
        "posts": add_duplicates([random_post() for _ in range(480)]),
        "post_lines": make_file_lines(post_files),
        "array_files": [
            {"file_name": f"{n}.json", "file_text": text}
            for n, text in enumerate(array_texts)
        ],
        "topic_messages": add_duplicates(
            [
                {
                    "message_id": index - 5,
                    "published_at": timestamp_at(choice(time_offsets)),
                    "payload": payload,
                }
                for index, payload in enumerate(payloads)
            ]
        ),
        "image_labels": add_duplicates(
            [
                {
                    "id": choice([*ids, "orphan"]),
                    "subreddit": choice([None, *SUBREDDITS]),
                    "description": choice(descriptions),
                    "score": choice([0.0, 0.5, 0.75, 1.0]),
                    "topicality": 0.5,
                }
                for _ in range(450)
            ]
        ),
        "url_responses": [
            {
                "url": url,
                "http_status": choice(statuses),
                "body": choice([None, *bodies]),
            }
            for url in urls[2:]
        ],
        "image_files": [
            {
                "file_path": path,
                "modified_at": timestamp_at(choice(time_offsets)),
                "body": choice(bodies),
            }
            for path in paths
        ],
        "manifest_lines": make_file_lines(
            {"b/1.csv": manifest_texts[::2], "_2.csv": manifest_texts[1::2]}
        ),
    }
