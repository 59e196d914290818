"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from postlake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_model,
    train_model,
)
from postlake.llm.ngram_store import ShardFiles, build_ngrams, hash_tokens
from tests.comparing import assert_rows
from tests.llm.builders import DOCUMENT_SCHEMA, random_words, words_of

START, END = "<start of text>", "<end of text>"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        sentences = [(START, *words_of(text), END) for text in texts]
        self.tokens = Counter(token for sentence in sentences for token in sentence[1:])
        ngram_counts = Counter(
            sentence[end - length : end]
            for sentence in sentences
            for end in range(2, len(sentence) + 1)
            for length in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, n in ngram_counts.items():
            count = (
                n
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram) - 1][count] += 1
        self.discounts = {
            length: (0, *estimate_discounts([histogram[n] for n in (1, 2, 3, 4)]))
            for length, histogram in counts_of_counts.items()
        }

    def probability(self, context, token):
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        if not (counts := self.followers.get(context)):
            return backoff_prob
        discounts = self.discounts[len(context)]
        count = counts.get(token, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def scores(self, text):
        sentence = (START, *words_of(text), END)
        tokens = sentence[1:]
        denominator = self.tokens.total() + len(self.tokens) + 1
        score = sum(
            math.log10(
                self.probability(sentence[max(i - self.order + 1, 0) : i], sentence[i])
            )
            for i in range(1, len(sentence))
        )
        base_score = sum(
            math.log10((self.tokens[token] + 1) / denominator) for token in tokens
        )
        n_known = sum(token in self.tokens for token in tokens)
        return len(tokens), n_known, base_score, score, 10 ** (-score / len(tokens))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


@pytest.mark.parametrize(
    ("order", "shard_size"), [(3, 10**6), (3, 400), (1, 400), (4, 900)]
)
def test_scores_match_reference_model(spark, order, shard_size):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, rng.randint(1, 50), 300)) for _ in range(130)]
    train_texts = [None, "", "KALO\tkalo É", *texts[:100], *texts[:3]]
    eval_texts = [None, " ", "never seen é", *texts[80:]]
    model = train_model(table(spark, train_texts), order, shard_size=shard_size)
    reference = ReferenceModel(train_texts, order)
    result = model.score(
        table(spark, eval_texts).selectExpr("*", "'clash' score")
    ).drop("text")
    assert_rows(
        result,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(eval_texts)],
    )

    for context in [(), (START,), tuple(words_of(texts[0])[:2]), ("never", "lo")]:
        vocabulary = [*reference.tokens, "unknown"]
        probabilities = (
            reference.probability(context[: order - 1], token) for token in vocabulary
        )
        assert sum(probabilities) == pytest.approx(1)


def test_each_distinct_ngram_is_searched_once(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, 60, 40)) for _ in range(100)]
    model = train_model(table(spark, texts[:80]))
    files = ShardFiles(model.root)
    hashes, bounds = hash_tokens(pa.array(texts))
    ngrams = build_ngrams(model.vocabulary.look_up(files, hashes)[1], bounds, 3)
    lookup_counts = []
    original_searchsorted = np.searchsorted

    def searchsorted_spy(keys, lookup_keys):
        lookup_counts.append(len(lookup_keys))
        return original_searchsorted(keys, lookup_keys)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    model.tables[-1].weights(files, ngrams, model.discounts[-1])
    # Start-of-text is the only context split across shards, and is looked up in a separate table.
    assert sum(lookup_counts) == np.unique(ngrams, axis=1).shape[1] + 1


@pytest.mark.parametrize("shard_size", [10**6, 40])
def test_null_empty_and_duplicate_rows_are_counted_and_scored(spark, shard_size):
    train_rows = [
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, "b a c"),
        (2, "b a c"),
        (3, "a " * 300),
    ]
    eval_rows = [*train_rows, (None, None), (4, "c c b b a a d"), (4, "d a b")]
    model = train_model(
        spark.createDataFrame(train_rows, DOCUMENT_SCHEMA), shard_size=shard_size
    )
    reference = ReferenceModel([text for _, text in train_rows], 3)
    result = model.score(spark.createDataFrame(eval_rows, DOCUMENT_SCHEMA))
    assert_rows(
        result, [(doc_id, text, *reference.scores(text)) for doc_id, text in eval_rows]
    )


def test_load_model_rejects_incompatible_format(spark, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps({"tables": [], "discounts": []}))
    with pytest.raises(ValueError, match="train it again"):
        load_model(spark, str(tmp_path))


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert estimate_discounts([9, 0, 0, 0]) == FALLBACK_DISCOUNTS
    assert estimate_discounts([9, 1, 90, 1]) == FALLBACK_DISCOUNTS


def test_model_trained_on_long_document_reloads_and_scores_held_out_text(
    spark, tmp_path
):
    phrase = "one two three four five "
    model_dir = str(tmp_path / "model")
    model = train_model(table(spark, [phrase * 150_000]), folder=model_dir)
    assert load_model(spark, model_dir) == model
    ordered, shuffled = model.score(
        table(spark, [phrase * 9, "two five one " * 15])
    ).collect()
    assert ordered.score > ordered.base_score > shuffled.score
    assert model.vocabulary.n_tokens == 750_001
    with pytest.raises(FileExistsError):
        train_model(table(spark, []), folder=model_dir)


def test_model_trained_on_empty_table(spark):
    model = train_model(table(spark, []))
    assert_rows(model.score(table(spark, ["a b"])), [(0, "a b", 3, 0, 0.0, 0.0, 1.0)])
    assert_rows(model.score(table(spark, [])), [])


@pytest.mark.parametrize("mounted", [True, False])
def test_shards_are_memory_mapped(spark, tmp_path, monkeypatch, mounted):
    files = ShardFiles(f"file:{tmp_path}")
    files.save("table", 0, np.arange(3), np.arange(0), np.arange(2))
    if not mounted:
        monkeypatch.setattr(files._store, "mounted_path", lambda key: None)
    arrays = files.load("table", 0)
    assert [array.tolist() for array in arrays] == [[0, 1, 2], [], [0, 1]]
    root_dir = tmp_path if mounted else Path(SparkFiles.getRootDirectory())
    [shard_path] = root_dir.rglob("table/00000000")
    np.memmap(shard_path, "<u8", "r+")[-1] = 7
    assert arrays[-1].tolist() == [0, 7]


def test_mapped_shards_are_cached_without_leaking_file_descriptors(tmp_path):
    files = ShardFiles(f"file:{tmp_path}")
    shards = range(3000)
    for shard in shards:
        files.save("table", shard, np.array([shard]))
    n_open_fds = len(os.listdir("/dev/fd"))
    mapped = [files.load("table", shard) for shard in shards]
    assert len(os.listdir("/dev/fd")) <= n_open_fds
    assert [arrays[0].item() for arrays in mapped] == list(shards)
    assert all(files.load("table", shard) is mapped[shard] for shard in shards)
