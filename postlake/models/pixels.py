"""Batched extraction of colour features from binary PPM images on executors."""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from postlake.functions.pictures import HEADER_PATTERN, MIN_SIDE

N_FEATURES = 12

_HEADER = re.compile(HEADER_PATTERN.encode() + b"\n")


def _shape(image_bytes: bytes | None) -> tuple[int, int] | None:
    header = _HEADER.match(image_bytes or b"")
    if not header:
        return None
    width, height = int(header[1]), int(header[2])
    is_complete = len(image_bytes) - header.end() == 3 * width * height
    return (height, width) if is_complete and min(width, height) >= MIN_SIDE else None


def quadrant_means(images: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature vector for each image, and a mask of the readable images.

    The features are the RGB means, scaled to [0, 1], of the top-left, top-right, bottom-left and
    bottom-right quadrants. With odd dimensions, the middle row or column counts as top or left.
    """
    indexes_by_shape = defaultdict(list)
    for index, image_bytes in enumerate(images):
        if shape := _shape(image_bytes):
            indexes_by_shape[shape].append(index)

    features = np.zeros((len(images), N_FEATURES))
    readable = np.zeros(len(images), dtype=bool)
    for (height, width), indexes in indexes_by_shape.items():
        pixel_bytes = b"".join(
            images[index][-3 * height * width :] for index in indexes
        )
        pixels = np.frombuffer(pixel_bytes, np.uint8).reshape(-1, height, width, 3)
        means = [
            quadrant.mean(axis=(1, 2), dtype=np.float64)
            for half in np.array_split(pixels, 2, axis=1)
            for quadrant in np.array_split(half, 2, axis=2)
        ]
        features[indexes] = np.hstack(means) / 255
        readable[indexes] = True
    return features, readable


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = N_FEATURES
) -> np.ndarray:
    """View an Arrow column of equal-length, non-null lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width)


def as_lists(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where ``is_valid`` is false."""
    is_valid = np.ones(len(matrix), dtype=bool) if is_valid is None else is_valid
    offsets = np.concatenate([[0], np.cumsum(is_valid) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, matrix[is_valid].ravel(), mask=pa.array(~is_valid)
    )


def colour_features(image_bytes: Column) -> Column:
    """Return an image's colour features as an array, or null if it is unreadable."""

    def extract_features(images: pa.Array) -> pa.Array:
        return as_lists(*quadrant_means(images.to_pylist()))

    return arrow_udf(extract_features, "array<double>")(image_bytes)
