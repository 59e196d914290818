"""Multi-label logistic regression.

MLlib fits one binary target per run, with dozens of passes each. With only twelve features,
Newton's method fits all targets together in a handful of passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.models.linear import LinearModel, logistic
from postlake.models.pixels import N_FEATURES, as_matrix

MAX_PASSES = 25
# Stop once a step's estimated gain in mean log-likelihood is below this value for every label.
TOLERANCE = 1e-3

_N_TERMS = 1 + N_FEATURES
# Centre the features on mid grey so that regularising the weights does not affect the bias.
_CENTRE = 0.5
# A small L2 penalty on the bias keeps it finite when a label is present in every example.
_PENALTY = np.diag([0.001] + [0.3] * N_FEATURES)


def _compute_hessian_and_gradient(
    examples: DataFrame, labels: Sequence[str], coefs: np.ndarray
) -> np.ndarray:
    """Return the Hessian of each label's total loss, with the gradient as an extra column."""
    shape = (len(labels), _N_TERMS, _N_TERMS + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            inputs = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch["features"]) - _CENTRE]
            )
            row_indices = pc.list_parent_indices(batch["labels"]).to_numpy()
            positions = pc.index_in(batch["labels"].flatten(), pa.array(labels))
            label_indices = positions.fill_null(-1).to_numpy()
            for index, label_coefs in enumerate(coefs):
                errors = logistic(inputs @ label_coefs)
                sums[index, :, :-1] += (inputs.T * (errors * (1 - errors))) @ inputs
                errors[row_indices[label_indices == index]] -= 1
                sums[index, :, -1] += errors @ inputs
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.select("features", "labels").mapInArrow(
        sum_partition, "place long, value double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("place")["value"].to_numpy().reshape(shape)


def fit_logistic(
    examples: DataFrame, labels: Sequence[str], n_examples: int
) -> LinearModel:
    """Fit one binary classifier per label from the ``features`` and ``labels`` columns.

    ``examples`` is scanned once per iteration, so it should be cached or materialised.
    """
    coefs = np.zeros((len(labels), _N_TERMS))
    for _ in range(MAX_PASSES if labels else 0):
        sums = _compute_hessian_and_gradient(examples, labels, coefs)
        gradients = sums[:, :, -1] + coefs @ _PENALTY
        steps = np.linalg.solve(sums[:, :, :-1] + _PENALTY, gradients[:, :, None])[
            :, :, 0
        ]
        coefs = coefs - steps
        if (gradients * steps).sum(axis=1).max() / 2 < TOLERANCE * n_examples:
            break
    weights = coefs[:, 1:]
    return LinearModel(
        list(labels), coefs[:, 0] - _CENTRE * weights.sum(axis=1), weights
    )
