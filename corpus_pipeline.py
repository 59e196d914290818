"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
See each operator for how it handles null, empty, duplicate and very long rows.
"""

from pyspark.sql import DataFrame, SparkSession

from postlake.llm.batches import use_small_batches
from postlake.llm.bpe import encode_texts
from postlake.llm.corpus import load
from postlake.llm.decontamination import drop_contaminated
from postlake.llm.jaccard import drop_near_duplicates
from postlake.llm.quality import QualityModel, with_statistics
from postlake.llm.queries import default_vocabulary, token_digests, training_labels
from postlake.session import enable_shuffle_cleanup
from postlake.workspace import materialize, new_output_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    use_small_batches(spark)
    stats_df = with_statistics(docs.select("doc_id", "text"))
    return QualityModel.fit(stats_df, training_labels(spark, sf_dir)).drop_rejected(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    use_small_batches(spark)
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with checksums of the ids and the decoded text."""
    use_small_batches(spark)
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), default_vocabulary(), decode=True
    )
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(), enable_shuffle_cleanup(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
