"""Test the queries on the sample corpus and the pipeline on a synthetic corpus."""

import hashlib
import html
import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postlake.llm import queries, sql
from tests.comparing import assert_rows
from tests.llm.builders import random_junk_text, random_prose, words_of


def read(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.near_duplicate_groups, "documents", sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, "embeddings", sql.NEAREST_EMBEDDINGS),
    ],
    ids=["near duplicates", "embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_rows(query(spark, sample_dir), connection.sql(statement).fetchall())


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)


def test_detects_licenses_named_in_documents(spark, sample_dir):
    pattern = (
        "MIT License|Apache License|General Public License|CC BY|All rights reserved"
    )
    docs = read(sample_dir, "documents")
    expected = [
        (doc["doc_id"],) for doc in docs for _ in set(re.findall(pattern, doc["text"]))
    ]
    assert_rows(queries.document_licenses(spark, sample_dir).select("doc_id"), expected)


def test_language_model_training_excludes_held_out_fold(spark, sample_dir):
    rows = [
        (
            doc["doc_id"],
            zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2,
            len(words_of(doc["text"])) + 1,
        )
        for doc in read(sample_dir, "documents")
    ]
    n_train_tokens = sum(n_tokens for _, held_out, n_tokens in rows if not held_out)
    scores = queries.language_model_scores(spark, sample_dir)
    counts = scores.select("doc_id", "held_out", "n_tokens", "train_tokens")
    assert_rows(counts, [(*row, n_train_tokens) for row in rows])


def test_quality_scores_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read(sample_dir, "labels")}
    scored = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    correct = [
        row.predicted == labels[row.doc_id] for row in scored if row.doc_id in labels
    ]
    assert sum(correct) > 0.95 * len(correct) > 0


def test_archived_page_digests_match_source_html(spark, sample_dir):
    bodies = {
        page["page_id"]: page["html"].encode() for page in read(sample_dir, "pages")
    }
    expected = [
        (n, len(body), hashlib.sha1(body).hexdigest()) for n, body in bodies.items()
    ]
    archived = queries.archived_pages(spark, sample_dir)
    assert_rows(archived.select("page_id", "payload_bytes", "payload_digest"), expected)


def test_tokenization_round_trip(spark, sample_dir):
    expected = [
        (doc["doc_id"], sha256(doc["text"])) for doc in read(sample_dir, "documents")
    ]
    tokenized = queries.tokenized_documents(spark, sample_dir)
    assert_rows(tokenized.select("doc_id", "decoded_sha256"), expected)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write 100 clean documents followed by low-quality, duplicate and contaminated ones."""
    rng = random.Random(10)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = [random_prose(rng, rng.randint(15, 40)) for _ in range(100)]
    question = random_prose(rng, 3)
    texts = [*clean, *(random_junk_text(rng) for _ in range(40)), None, ""]
    texts += [clean[0], clean[1] + "One more.", random_prose(rng, 20) + question]
    rows = [*enumerate(texts), (2, clean[2])]
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "lang": None, "score": "x"} for n, text in rows
        ],
        "labels": [{"doc_id": n, "quality": int(n < 100)} for n in range(140)],
        "benchmark": [{"item_id": item_id, "text": question} for item_id in (9, 10)],
    }
    tables["documents"][0]["lang"] = "en"
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), data_dir / f"{name}.parquet")
    return data_dir, clean


def test_leaked_item_ids_are_sorted_lexicographically(spark, planted):
    contaminated = queries.benchmark_overlap(spark, str(planted[0])).filter(
        "contaminated"
    )
    assert_rows(
        contaminated.select("doc_id", "n_items", "items_sha256"),
        [(144, 2, sha256("10,9"))],
    )


def test_pipeline_keeps_exactly_the_clean_documents(spark, planted):
    data_dir, clean = planted
    result = corpus_pipeline.run(spark, str(data_dir)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(result, enumerate(map(sha256, clean)))


def test_stages_preserve_schema_on_empty_input(spark, planted):
    data_dir = str(planted[0])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 0")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 4
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 3
