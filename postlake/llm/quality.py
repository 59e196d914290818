"""Document quality classifier using regularized quadratic discriminant analysis on text statistics.

Each class is a normal distribution whose covariance is shrunk towards the pooled covariance and
towards the variances of the whole sample (Friedman, "Regularized discriminant analysis"). Spark
aggregates the moments of all labelled rows; only those sums are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.types import ArrayType

from postlake.llm.arrays import to_list_array, from_list_array
from postlake.llm.batches import SliceFunction, to_table, with_computed_fields
from postlake.llm.rows import columns_except
from postlake.llm.text_statistics import STATISTIC_NAMES, TextStatistics
from postlake.schemas import DOUBLE, INT, record

# Keep borderline documents: dropping good text costs more than keeping some low-quality text.
MIN_QUALITY_SCORE = 0.3
# Weights of the pooled covariance and of the overall variances in each class's covariance.
POOLING = 0.1
SHRINKAGE = 0.1

STATISTICS = record(statistics=ArrayType(DOUBLE))
SCORE = record(score=DOUBLE)

_MOMENT = record(label=INT, cell=INT, total=DOUBLE)
# Prevents a constant feature from making a covariance matrix singular.
_MIN_VARIANCE = 1e-6


def _valid_text() -> Column:
    return make_valid_utf8(col("text"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the ``statistics`` column, computed from each row's full ``text``."""

    def init_task() -> SliceFunction:
        compute_stats = TextStatistics()
        return lambda texts: [
            to_list_array(
                compute_stats(texts).ravel(),
                len(STATISTIC_NAMES) * np.arange(len(texts) + 1),
            )
        ]

    return with_computed_fields(docs, _valid_text(), STATISTICS, init_task)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return from_list_array(statistics)[0].reshape(-1, len(STATISTIC_NAMES))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class sums of the outer products of (1, statistics) for each batch."""
    for batch in batches:
        design_matrix = np.insert(_to_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments = (class_rows.T @ class_rows).ravel()
            cell_indices = np.arange(len(moments))
            yield from to_table(
                _MOMENT, [label] * len(moments), cell_indices, moments
            ).to_batches()


@dataclass(frozen=True)
class _Normal:
    """A weighted normal density whose covariance is stored as an inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, weight: float) -> "_Normal":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            np.log(weight) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier that models the text statistics of bad and good documents."""

    bad: _Normal
    good: _Normal

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> "QualityModel":
        """Fit on features (``doc_id``, ``statistics``) and labels (``doc_id``, ``quality``).

        Quality is 1 for good and 0 for bad. Other values and null ids are ignored. Labels are
        deduplicated, and a document with both labels counts in both classes.
        """
        label = col("quality").cast("int").alias("label")
        valid_labels = (
            labels.filter(col("quality").isin(0, 1)).select("doc_id", label).distinct()
        )
        examples = (
            features.select("doc_id", "statistics")
            .join(valid_labels, "doc_id")
            .drop("doc_id")
        )
        totals = (
            examples.mapInArrow(_partial_moments, _MOMENT)
            .groupBy("label", "cell")
            .sum("total")
        )
        moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
        for quality, cell, total in totals.collect():
            moments[quality].flat[cell] = total
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float = POOLING, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Build a model from each class's sums of outer products of (1, statistics).

        Class priors use add-one smoothing. If either class has no examples, both use the same
        density, and every score equals the prior of the good class.
        """
        counts = moments[:, 0, 0]
        overall_params = _mean_and_covariance(moments.sum(axis=0))
        class_params = (
            list(map(_mean_and_covariance, moments))
            if counts.all()
            else [overall_params] * 2
        )
        pooled_cov = np.average(
            [cov for _, cov in class_params], axis=0, weights=counts + 1
        )
        variances = np.diag(shrinkage * overall_params[1].diagonal() + _MIN_VARIANCE)

        def build_density(
            mean: np.ndarray, covariance: np.ndarray, count: float
        ) -> _Normal:
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            return _Normal.of(
                mean, (1 - shrinkage) * blended_cov + variances, count + 1
            )

        return cls(
            *(
                build_density(*params, count)
                for params, count in zip(class_params, counts)
            )
        )

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        log_odds = self.good.log_density(statistics) - self.bad.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score_statistics(self, features: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column using precomputed ``statistics``."""

        def score_batch(statistics: pa.Array) -> list[np.ndarray]:
            return [self.probabilities(_to_matrix(statistics))]

        return with_computed_fields(
            features, col("statistics"), SCORE, lambda: score_batch
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, which ranges from 0 to 1 (higher is better).

        The score depends only on ``text``. Null text is treated as empty.
        """

        def init_task() -> SliceFunction:
            compute_stats = TextStatistics()
            return lambda texts: [self.probabilities(compute_stats(texts))]

        return with_computed_fields(docs, _valid_text(), SCORE, init_task)

    def drop_rejected(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return the documents that score at least ``min_score``, with their columns unchanged."""
        wrapped = docs.select("text", struct(*columns_except(docs)).alias("row"))
        return self.score(wrapped).filter(col("score") >= min_score).select("row.*")
