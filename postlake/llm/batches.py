"""Apply vectorised functions to a column in small slices to bound per-task memory usage."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.llm.arrays import lengths_to_bounds, runs
from postlake.llm.rows import columns_except
from postlake.operators.columns import unused_name

# Soft size limit: a slice ends with the text that crosses it, so texts are never split.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a column slice to one array or list per output field.
SliceFunction = Callable[[pa.Array], Sequence]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    By default a batch uses up to 64 MB, in several off-heap buffers on the executor.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(SLICE_BYTES))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and bounds of the texts, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_bounds(length_fn(values).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(runs(offsets // SLICE_BYTES).tolist()):
        yield slice(start, end)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the size of the values in ``column``."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column]):
            yield batch[row_slice]


def to_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from one Arrow array, NumPy array or list per field."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_table(schema: StructType, *columns) -> pa.Table:
    """Build the Arrow table returned by a grouped map function from one sequence per field."""
    return pa.Table.from_batches([to_batch(to_arrow_schema(schema), columns)])


def with_computed_fields(
    df: DataFrame,
    input_col: Column,
    schema: StructType,
    init_task: Callable[[], SliceFunction],
) -> DataFrame:
    """Add fields computed from ``input_col``, replacing existing columns with the same names.

    Only ``input_col`` is sent to Python. ``init_task`` runs once per task and may load a model.
    """
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = None
        for values in batches:
            slice_fn = slice_fn or init_task()
            for row_slice in _iter_slices(values):
                yield to_batch(
                    arrow_schema, slice_fn(values[row_slice])
                ).to_struct_array()
        # Release this task's memory, since the Python worker is reused for other tasks.
        del slice_fn
        gc.collect()
        pa.default_memory_pool().release_unused()

    other_cols = columns_except(df, schema.names)
    result_col = unused_name(df, "result")
    return df.select(*other_cols, compute(input_col).alias(result_col)).select(
        *other_cols, f"{result_col}.*"
    )
