"""Queries that run each operator on a full corpus table, given a session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size, sort_array, to_json

from postlake.llm.bpe import ByteVocabulary, encode_texts
from postlake.llm.corpus import in_fold, load
from postlake.llm.decontamination import find_contamination
from postlake.llm.jaccard import jaccard_components
from postlake.llm.kneser_ney import train_model
from postlake.llm.licenses import scan_licenses
from postlake.llm.main_text import extract_main_text
from postlake.llm.quality import MIN_QUALITY_SCORE, QualityModel, with_statistics
from postlake.llm.topk import quantize, top_inner_products
from postlake.llm.warc import read_warc, write_warc
from postlake.workspace import materialize, new_output_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

EMBEDDING_SCALE = 64
QUERY_ID_DIVISOR = 20
NEIGHBOURS = 20


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.8."""
    return jaccard_components(_texts(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses that each document mentions or quotes."""
    return scan_licenses(_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = load(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds and score all documents."""
    docs = _texts(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    model = train_model(docs.filter("NOT held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, items and spans."""
    contamination = find_contamination(
        _texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("hit_spans").alias("hit_spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    output_dir = new_output_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner product matches for each embedding whose id is a multiple of 20."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding"), EMBEDDING_SCALE))
    queries = vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% holdout set that must be excluded from classifier training."""
    return in_fold(0, 5)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels that are not held out."""
    return load(spark, data_dir, "labels").filter(~is_quality_holdout())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    features = materialize(with_statistics(_texts(spark, data_dir)).drop("text"))
    model = QualityModel.fit(features, training_labels(spark, data_dir))
    return model.score_statistics(features).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def default_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return ByteVocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the checksums of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums of both outputs."""
    encoded = encode_texts(
        _texts(spark, data_dir), default_vocabulary(tokenizer_dir), decode=True
    )
    return encoded.select("doc_id", *token_digests())
