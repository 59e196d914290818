"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling". Training
writes n-gram counts to shared storage as sorted hash arrays. For scoring, workers memory-map those
arrays, so texts are not shuffled and the model is neither broadcast nor collected.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlake import filesystem
from postlake.llm.arrays import factorize, segmented_sum
from postlake.llm.batches import with_computed_fields
from postlake.llm.ngram_counts import count_ngrams, count_vocabulary
from postlake.llm.ngram_store import (
    NgramTable,
    ShardFiles,
    Vocabulary,
    build_ngrams,
    hash_tokens,
)
from postlake.objectstore import ObjectStore
from postlake.schemas import DOUBLE, LONG, record
from postlake.session import enable_shuffle_cleanup
from postlake.workspace import new_output_path, scratch_scope

ORDER = 3
# Target number of n-grams that one task counts at a time.
SHARD_SIZE = 1_200_000
# Discounts for counts of 1, 2 and 3+, used if a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORES = record(
    n_tokens=LONG, n_known=LONG, base_score=DOUBLE, score=DOUBLE, perplexity=DOUBLE
)

_METADATA_FILE = "model.json"
# Version of the shard format. Metadata written by version 1 has no version field.
_FORMAT_VERSION = 2


def estimate_discounts(frequencies: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts 1 to 4."""
    if not all(frequencies):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(frequencies, 1))
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """Lightweight metadata for a stored model: its tables and discounts, from unigrams up."""

    root: str
    tables: tuple[NgramTable, ...]
    discounts: tuple[tuple[float, ...], ...]

    @property
    def vocabulary(self) -> Vocabulary:
        """The training vocabulary."""
        return self.tables[0].vocabulary

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``SCORES`` columns for each row's ``text``, replacing any with the same names.

        ``score`` is the log10 probability of all tokens, and ``perplexity`` is derived from it.
        ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.
        ``n_known`` counts the in-vocabulary tokens. A null text is scored as a single end token.
        """
        return with_computed_fields(
            docs,
            col("text"),
            SCORES,
            lambda: partial(self._score, ShardFiles(self.root)),
        )

    def _score(self, files: ShardFiles, texts: pa.Array) -> tuple[np.ndarray, ...]:
        vocabulary = self.vocabulary
        hashes, bounds = hash_tokens(texts)
        unique_hashes, word_indices = factorize(hashes)
        counts, ids = vocabulary.look_up(files, unique_hashes)
        base_log_probs = np.log10(
            (counts + 1.0) / (vocabulary.n_tokens + vocabulary.n_distinct + 1)
        )
        probabilities = self._probabilities(files, ids, word_indices, bounds)
        n_tokens = np.diff(bounds)
        scores = segmented_sum(np.log10(probabilities), bounds)
        n_known = segmented_sum((counts > 0)[word_indices], bounds)
        base_scores = segmented_sum(base_log_probs[word_indices], bounds)
        return n_tokens, n_known, base_scores, scores, 10 ** (-scores / n_tokens)

    def _probabilities(
        self,
        files: ShardFiles,
        ids: np.ndarray,
        word_indices: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return each token's probability, interpolated across all n-gram orders.

        Interpolation starts from a uniform distribution over the vocabulary and the unknown token.
        ``ids`` holds one id per distinct word, since unigram probabilities need no context.
        """
        discounted_probs, backoff_weights = self.tables[0].weights(
            files, ids[np.newaxis], self.discounts[0]
        )
        probabilities = (
            discounted_probs + backoff_weights * (1 / (self.vocabulary.n_distinct + 1))
        )[word_indices]
        ngrams = build_ngrams(ids[word_indices], bounds, len(self.tables))
        for table, discounts in zip(self.tables[1:], self.discounts[1:]):
            discounted_probs, backoff_weights = table.weights(
                files, ngrams[-table.order :], discounts
            )
            probabilities = discounted_probs + backoff_weights * probabilities
        return probabilities


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_size: int = SHARD_SIZE,
) -> KneserNeyModel:
    """Train a model on the ``text`` column and write it to a new folder shared by all executors.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per row.
    Null text is treated as empty, and rows are not deduplicated. A model trained on no rows has
    only the unknown token and assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    root = filesystem.qualify(spark, folder or new_output_path(spark, "language-model"))
    if filesystem.exists(spark, f"{root}/{_METADATA_FILE}"):
        raise FileExistsError(f"{root} holds a model already")
    with scratch_scope(), enable_shuffle_cleanup(spark):
        vocabulary = count_vocabulary(texts, root, shard_size)
        per_order_results = list(
            count_ngrams(texts, root, vocabulary, order, shard_size)
        )
    tables, frequencies = zip(*reversed(per_order_results))
    model = KneserNeyModel(root, tables, tuple(map(estimate_discounts, frequencies)))
    metadata_json = json.dumps(asdict(model) | {"layout": _FORMAT_VERSION})
    ObjectStore(root).write(_METADATA_FILE, [metadata_json.encode()])
    return model


def load_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a fully trained model from ``folder``."""
    root = filesystem.qualify(spark, folder)
    metadata = json.loads(ObjectStore(root).read(_METADATA_FILE))
    if metadata.get("layout") != _FORMAT_VERSION:
        raise ValueError(
            f"the model in {root} is stored in another layout; train it again"
        )
    tables = tuple(
        NgramTable(**table | {"vocabulary": Vocabulary(**table["vocabulary"])})
        for table in metadata["tables"]
    )
    return KneserNeyModel(root, tables, tuple(map(tuple, metadata["discounts"])))
