"""Byte-level BPE: encode text to token ids and offsets, and decode it, without a shuffle."""

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import ArrayType

from postlake.llm.arrays import to_list_array, lengths_to_bounds, from_list_array
from postlake.llm.batches import SliceFunction, text_bytes, with_computed_fields
from postlake.llm.pair_merging import PairMerger, token_pairs
from postlake.llm.pretokenizer import Pretokenizer
from postlake.schemas import BINARY, INT, concat_schemas, record

# ``offsets`` holds each token's starting byte offset in the UTF-8 text.
TOKENS = record(ids=ArrayType(INT), offsets=ArrayType(INT))
DECODED = record(decoded=BINARY)

# Limit the vocabulary size because it is broadcast.
MAX_TOKENS = 1 << 21


class ByteVocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pairs: np.ndarray | None = None):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS}"
            )
        self.ranks = dict(ranks)
        self.pairs = token_pairs(ranks) if pairs is None else pairs
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    @classmethod
    def read(cls, path: str | Path) -> "ByteVocabulary":
        """Read a local file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset within its text."""
        starts = lengths_to_bounds(self._lengths[ids])
        return (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or has an invalid id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        bounds = lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, bounds), b""), None
        )


class Encoder:
    """BPE encoder for slices of a text column. Each task has its own instance and cache."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer()
        self._merger = PairMerger(vocabulary.ranks, vocabulary.pairs)

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and byte offsets for each text."""
        data, text_bounds = text_bytes(texts)
        piece_bounds = self._pretokenizer.split(data, text_bounds)
        buffers = [None, pa.py_buffer(piece_bounds), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_bounds) - 1, buffers
        )
        ids, piece_id_bounds = from_list_array(self._merger.encode(pieces))
        id_bounds = piece_id_bounds[np.searchsorted(piece_bounds, text_bounds)]
        return to_list_array(ids, id_bounds), to_list_array(
            self._vocabulary.offsets(ids, id_bounds), id_bounds
        )


def _broadcast_vocabulary(
    spark: SparkSession, vocabulary: ByteVocabulary
) -> Callable[[], ByteVocabulary]:
    """Broadcast a vocabulary as plain data, which executors can load without this package."""
    vocab_bc = spark.sparkContext.broadcast((vocabulary.ranks, vocabulary.pairs))
    return lambda: ByteVocabulary(*vocab_bc.value)


def encode_texts(
    docs: DataFrame, vocabulary: ByteVocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, adding the token ``ids`` and byte ``offsets``.

    If ``decode`` is set, the same task also adds the ``decoded`` bytes for round-trip validation.
    Existing columns with the same names are replaced. There are no special tokens. Null or empty
    text produces no tokens, and invalid UTF-8 is read as replacement characters.
    """
    load_vocab = _broadcast_vocabulary(docs.sparkSession, vocabulary)

    def init_task() -> SliceFunction:
        task_vocab = load_vocab()
        encoder = Encoder(task_vocab)

        def round_trip(texts: pa.Array) -> tuple[pa.Array, ...]:
            ids, offsets = encoder(texts)
            return ids, offsets, task_vocab.decode(ids)

        return round_trip if decode else encoder

    schema = concat_schemas(TOKENS, DECODED) if decode else TOKENS
    return with_computed_fields(docs, make_valid_utf8(col("text")), schema, init_task)


def decode_tokens(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    load_vocab = _broadcast_vocabulary(df.sparkSession, vocabulary)

    def init_task() -> SliceFunction:
        task_vocab = load_vocab()
        return lambda ids: [task_vocab.decode(ids)]

    return with_computed_fields(df, col("ids"), DECODED, init_task)
