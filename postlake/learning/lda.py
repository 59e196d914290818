"""Online LDA optimised for large numbers of short documents.

MLlib runs inference one document at a time, which is mostly overhead for a dozen terms. Here each
task vectorises inference over thousands of documents. The updates and random sampling match
MLlib's ``LDA``, so the fitted model is identical up to rounding error.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt

from postlake.workspace import cached, new_scratch_path, scratch_scope

# A document has converged once the mean absolute change in its topic weights is at most this value.
TOLERANCE = 1e-3
# Each task buffers about one chunk of terms and processes it in blocks that fit the CPU cache.
TERMS_PER_CHUNK = 1 << 20
TERMS_PER_BLOCK = 1 << 14

_START_SHAPE = 100.0
_NEVER_ZERO = 1e-100
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Return ``exp(digamma(x))`` from the asymptotic series at ``x + 6``, minus six reciprocals."""
    inverse = 1 / (values + 6)
    inverse_sq = inverse * inverse
    series = inverse_sq * _DIGAMMA_SERIES[0]
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= inverse_sq
    product = values * (values + 5)
    series -= (2 * values + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    series -= 0.5 * inverse
    return np.exp(series, out=series) / inverse


def _update_topic_distributions(
    gamma: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Update ``gamma`` in place until at least half of the documents in a block have converged.

    Returns a mask of unconverged documents. ``weights`` is indexed by topic, term and document.
    Padding terms have a count of 0.
    """
    is_active = np.ones(gamma.shape[1], dtype=bool)
    current = gamma
    while 2 * np.count_nonzero(is_active) > len(is_active):
        theta = _exp_digamma(current)
        ratios = counts / (np.einsum("ktd,kd->td", weights, theta) + _NEVER_ZERO)
        updated = theta * np.einsum("ktd,td->kd", weights, ratios) + 1 / len(gamma)
        exceeds_tolerance = np.abs(updated - current).mean(axis=0) > TOLERANCE
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        gamma[:, converged], is_active[converged], current = (
            updated[:, converged],
            False,
            updated,
        )
    gamma[:, is_active] = current[:, is_active]
    return is_active


def _infer_topic_term_counts(
    documents: pa.RecordBatch, weights: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's topic distribution and return the expected topic-term counts."""
    terms, counts = (
        documents[name].flatten().to_numpy() for name in ("terms", "counts")
    )
    lengths = documents["terms"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    gamma = start[:, None].repeat(len(documents), axis=1)
    pending = np.argsort(lengths, kind="stable")
    pending = pending[lengths[pending] > 0]
    while len(pending):
        unconverged = []
        while len(pending):
            next_lengths = lengths[pending[:TERMS_PER_BLOCK]]
            fits_in_block = (
                next_lengths * np.arange(1, len(next_lengths) + 1) <= TERMS_PER_BLOCK
            )
            block, pending = np.split(
                pending, [max(np.count_nonzero(fits_in_block), 1)]
            )
            pos = np.arange(lengths[block[-1]])[:, None]
            idx = offsets[block] + np.minimum(pos, lengths[block] - 1)
            block_gamma = gamma.take(block, axis=1)
            padded = counts[idx] * (pos < lengths[block])
            unconverged.append(
                block[
                    _update_topic_distributions(
                        block_gamma, weights.take(terms[idx], axis=1), padded
                    )
                ]
            )
            gamma[:, block] = block_gamma
        pending = np.concatenate(unconverged)

    theta = _exp_digamma(gamma)
    phi_norm = sum(
        row.repeat(lengths) * topic[terms] for row, topic in zip(theta, weights)
    )
    ratios = (
        counts
        * documents["n_draws"].to_numpy().repeat(lengths)
        / (phi_norm + _NEVER_ZERO)
    )
    n_terms = weights.shape[1]
    return weights * [
        np.bincount(terms, row.repeat(lengths) * ratios, n_terms) for row in theta
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches into chunks, deduplicating documents per batch with counts in ``n_draws``."""
    buffer, n_terms = [], 0
    for batch in batches:
        doc_ids = batch["document"].to_numpy()
        _, first_indices, n_draws = np.unique(
            doc_ids, return_index=True, return_counts=True
        )
        buffer.append(
            batch.take(first_indices).append_column("n_draws", pa.array(n_draws))
        )
        n_terms += len(first_indices) + len(buffer[-1]["terms"].flatten())
        if n_terms >= TERMS_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer, n_terms = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _aggregate_expected_counts(
    sampled_docs: DataFrame, topics: np.ndarray, initial_gammas: np.ndarray
) -> np.ndarray:
    """Sum the expected topic-term counts over all sampled documents."""
    weights = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))
    weights_bc = sampled_docs.sparkSession.sparkContext.broadcast(weights)
    topic_cols = [f"topic_{index}" for index in range(len(topics))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights_bc.value.shape)
        for chunk in _coalesce_batches(batches):
            sums += _infer_topic_term_counts(
                chunk, weights_bc.value, initial_gammas[TaskContext.get().partitionId()]
            )
        seen_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_terms, *sums.take(seen_terms, axis=1)], ["term", *topic_cols]
        )

    schema = ", ".join(["term long", *(f"{name} double" for name in topic_cols)])
    try:
        totals = (
            sampled_docs.mapInArrow(sum_partition, schema)
            .groupBy("term")
            .sum(*topic_cols)
            .toArrow()
        )
    finally:
        weights_bc.destroy()
    terms, *counts_by_topic = (column.to_numpy() for column in totals.columns)
    expected_counts = np.zeros(topics.shape)
    expected_counts[:, terms] = counts_by_topic
    return expected_counts


def _init_topic_distribution(
    spark: SparkSession, seed: int, n_topics: int
) -> list[float]:
    """Sample the near-uniform initial topic weights shared by the documents of one partition."""
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed)
    gamma_dist = distributions.Gamma(
        _START_SHAPE, 1 / _START_SHAPE, distributions.RandBasis(rng)
    )
    return [gamma_dist.draw() for _ in range(n_topics)]


def _with_topics(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray
) -> LocalLDAModel:
    """Copy the model with a new topics matrix, which MLlib only accepts from a saved model."""
    with scratch_scope():
        source_path = new_scratch_path(spark)
        target_path = new_scratch_path(spark)
        model.save(source_path)
        spark.read.text(f"{source_path}/metadata").write.text(f"{target_path}/metadata")
        model_data = spark.read.parquet(f"{source_path}/data")
        matrix = DenseMatrix(topics.shape[1], len(topics), topics.ravel())
        row = model_data.first().asDict() | {"topicsMatrix": matrix}
        rdd = spark.sparkContext.parallelize([row], 1)
        spark.createDataFrame(rdd, model_data.schema).write.parquet(
            f"{target_path}/data"
        )
        return LocalLDAModel.load(target_path)


def fit_lda(documents: DataFrame, n_topics: int, n_iter: int) -> LocalLDAModel:
    """Fit an LDA model on the sparse term counts in ``features``.

    Each iteration samples the documents with replacement, at a sampling rate of 1.
    """
    spark = documents.sparkSession
    lda = LDA(
        k=n_topics,
        seed=0,
        maxIter=0,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    # With maxIter=0, fit only initialises the topics, so it just needs the vocabulary size.
    initial_model = lda.fit(documents.limit(1))
    topics = np.ascontiguousarray(initial_model.topicsMatrix().toArray().T)
    seed_rng = spark._jvm.java.util.Random(lda.getSeed())
    # Skip the first seed, which was used to initialise the topics.
    seed_rng.nextLong()

    vector = unwrap_udt("features")
    term_counts = documents.select(
        monotonically_increasing_id().alias("document"),
        vector["indices"].alias("terms"),
        vector["values"].alias("counts"),
    )
    with cached(term_counts):
        partition_ids, n_steps = range(term_counts.rdd.getNumPartitions()), 0
        for _ in range(n_iter):
            sampled_docs = term_counts.sample(
                True, lda.getSubsamplingRate(), seed_rng.nextLong()
            )
            if sampled_docs.isEmpty():
                continue
            seed, n_steps = seed_rng.nextLong(), n_steps + 1
            initial_gammas = np.array(
                [
                    _init_topic_distribution(spark, seed + index, n_topics)
                    for index in partition_ids
                ]
            )
            expected_counts = _aggregate_expected_counts(
                sampled_docs, topics, initial_gammas
            )
            if expected_counts.any():
                step_size = (
                    lda.getLearningOffset() + n_steps
                ) ** -lda.getLearningDecay()
                topics = (1 - step_size) * topics + step_size * (
                    expected_counts + 1 / n_topics
                )
    return _with_topics(
        spark, initial_model.copy({initial_model.maxIter: n_iter}), topics
    )
