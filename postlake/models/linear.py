"""Logistic regression models over colour features, stored as one table row per label."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from postlake.models.interface import LABELS, PREDICTION
from postlake.models.pixels import N_FEATURES, as_lists, as_matrix, quadrant_means
from postlake.schemas import MODEL_ROW

# The model is serialized to every task, so its size is checked on load.
MAX_LABELS = 10_000
DETECTION_THRESHOLD = 0.5


def logistic(logits: np.ndarray) -> np.ndarray:
    """Return ``1 / (1 + exp(-logits))``."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A bias and weight vector per label. ``detect`` is a labeller; ``classify`` a classifier."""

    descriptions: list[str | None]
    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, models: DataFrame, name: str) -> "LinearModel":
        """Load a model by name. Raise ``ValueError`` if it does not exist."""
        rows = models.filter(col("model_name") == name).limit(MAX_LABELS + 1).collect()
        if not rows:
            raise ValueError(f"there is no model named {name!r}")
        if len(rows) > MAX_LABELS:
            raise ValueError(f"model {name!r} has more than {MAX_LABELS} labels")
        rows.sort(key=lambda row: row.label_no)
        return cls(
            [row.description for row in rows],
            np.array([row.bias for row in rows]),
            np.array([row.weights for row in rows]).reshape(len(rows), N_FEATURES),
        )

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Serialize the model to a DataFrame that :meth:`from_table` can load."""
        columns = {
            "model_name": pa.array([name] * len(self.descriptions), pa.string()),
            "label_no": pa.array(range(1, len(self.descriptions) + 1), pa.int32()),
            "description": pa.array(self.descriptions, pa.string()),
            "bias": self.biases,
            "weights": as_lists(self.weights),
        }
        return spark.createDataFrame(pa.table(columns), MODEL_ROW)

    def score_matrix(self, features: np.ndarray) -> np.ndarray:
        """Return the score of every label for each feature vector."""
        # Avoid matmul, whose rounding can depend on a row's position in the batch.
        logits = np.zeros((len(features), len(self.biases)))
        for values, weights in zip(features.T, self.weights.T):
            logits += np.multiply.outer(values, weights)
        return logistic(logits + self.biases)

    def scores(self, features: Column) -> Column:
        """Return all scores, in label order, for a column of non-null feature vectors."""

        def score(vectors: pa.Array) -> pa.Array:
            return as_lists(self.score_matrix(as_matrix(vectors)))

        return arrow_udf(score, "array<double>")(features)

    def detect(self, image_bytes: Column) -> Column:
        """Return every label that scores at least 0.5, highest score first.

        A label's topicality is its score divided by the sum of the scores returned for the image.
        """

        def detect_labels(images: pa.Array) -> pa.Array:
            features, readable = quadrant_means(images.to_pylist())
            scores = self.score_matrix(features)
            image_ids, label_ids = np.nonzero(
                (scores >= DETECTION_THRESHOLD) & readable[:, None]
            )
            label_ids = label_ids[
                np.lexsort((label_ids, -scores[image_ids, label_ids], image_ids))
            ]
            top_scores = scores[image_ids, label_ids]
            totals = np.bincount(image_ids, top_scores, minlength=len(images))
            entries = pa.StructArray.from_arrays(
                [self._names(label_ids), top_scores, top_scores / totals[image_ids]],
                LABELS.elementType.names,
            )
            offsets = np.searchsorted(image_ids, np.arange(len(images) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, entries, mask=pa.array(~readable))

        return arrow_udf(detect_labels, LABELS)(image_bytes)

    def classify(self, image_bytes: Column) -> Column:
        """Return the highest-scoring label, choosing the first on a tie."""

        def classify_images(images: pa.Array) -> pa.Array:
            features, readable = quadrant_means(images.to_pylist())
            scores = self.score_matrix(features)
            fields = [self._names(scores.argmax(axis=1)), scores.max(axis=1)]
            return pa.StructArray.from_arrays(
                fields, PREDICTION.names, mask=pa.array(~readable)
            )

        return arrow_udf(classify_images, PREDICTION)(image_bytes)

    def _names(self, label_ids: np.ndarray) -> pa.Array:
        return pa.array(self.descriptions, pa.string()).take(label_ids)
