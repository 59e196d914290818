"""The image model interface used by jobs, and UDF adapters for models written in Python."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType
from pyspark.sql.pandas.types import to_arrow_type

from postlake.schemas import DOUBLE, STRING, record

LABELS = ArrayType(record(description=STRING, score=DOUBLE, topicality=DOUBLE))
PREDICTION = record(label=STRING, score=DOUBLE)

# Maps image bytes to ``LABELS`` (highest score first, possibly empty), or null if unreadable.
Labeller = Callable[[Column], Column]
# Maps image bytes to one ``PREDICTION``, or null if unreadable.
Classifier = Callable[[Column], Column]

# Loads a model inside a task. The model takes a list of image bytes and returns a result for each.
ModelLoader = Callable[[], Callable[[list[bytes]], Sequence]]

DEFAULT_BATCH_SIZE = 32


def _make_model_udf(load_model: ModelLoader, return_type: DataType, batch_size: int):
    arrow_type = to_arrow_type(return_type)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            images = batch.to_pylist()
            non_null_indexes = [
                index for index, image in enumerate(images) if image is not None
            ]
            predictions = {}
            for start in range(0, len(non_null_indexes), batch_size):
                indexes = non_null_indexes[start : start + batch_size]
                predictions.update(
                    zip(indexes, model([images[i] for i in indexes]), strict=True)
                )
            yield pa.array(
                [predictions.get(index) for index in range(len(images))], arrow_type
            )

    return arrow_udf(predict_batches, return_type)


def python_labeller(
    load_model: ModelLoader, batch_size: int = DEFAULT_BATCH_SIZE
) -> Labeller:
    """Build a labeller from a local model or a hosted model's client, loaded once per task.

    For each image, the model returns a list of ``(description, score, topicality)``, or None.
    """
    return _make_model_udf(load_model, LABELS, batch_size)


def python_classifier(
    load_model: ModelLoader, batch_size: int = DEFAULT_BATCH_SIZE
) -> Classifier:
    """Like :func:`python_labeller`, for a model that returns ``(label, score)`` or None."""
    return _make_model_udf(load_model, PREDICTION, batch_size)
