"""Tests for the shared word splitting, shingling, batching and packet partitioning helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.batches import SLICE_BYTES, slice_batches, to_table
from postlake.llm.packets import PACKET, PacketPartitioner
from postlake.llm.words import shingle_sets, split_words
from postlake.schemas import LONG, record
from tests.comparing import assert_rows
from tests.llm.builders import words_of

TEXTS = st.lists(st.none() | st.text("aAbÉé\0\xa0😀 \t\n", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_sizes_match_reference(texts, size):
    words = split_words(pa.array(texts, pa.string()))
    expected = [
        len(
            {
                tuple(tokens[i : i + size])
                for i in range(max(len(tokens) - size + 1, bool(tokens)))
            }
        )
        for tokens in map(words_of, texts)
    ]
    assert (
        np.diff(shingle_sets(words.hashes(), words.bounds, size)[1]).tolist()
        == expected
    )


def test_slice_batches_splits_on_row_boundaries():
    texts = ["a" * (3 * SLICE_BYTES), None, "b", "c" * SLICE_BYTES, ""]
    batches = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:1],
        texts[1:4],
        texts[4:],
    ]


@pytest.mark.parametrize(
    ("small_values", "fan_out"), [(False, 100), (True, 100), (True, 3)]
)
def test_partitioner_routes_records_to_assigned_buckets(spark, small_values, fan_out):
    partitioner = PacketPartitioner(
        11, n_fields=2, small_values=small_values, fan_out=fan_out
    )
    output_schema = record(bucket=LONG, number=LONG, negated=LONG)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().view(np.uint64)
            records = np.stack([ids, -ids])
            yield from partitioner.pack(
                partitioner.bucket_of(ids * ids), records
            ).to_batches()

    def unpack_bucket(packets):
        records = partitioner.unpack(packets).view(np.int64)
        return to_table(
            output_schema, [packets["bucket"][0].as_py()] * records.shape[1], *records
        )

    packets_df = spark.range(0, 200, 1, 4).mapInArrow(pack_batches, PACKET)
    result_df = partitioner.grouped(packets_df).applyInArrow(
        unpack_bucket, output_schema
    )
    assert_rows(result_df, [(n * n % 11, n, -n) for n in range(200)])
