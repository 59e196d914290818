"""Benchmark contamination detection using an Aho-Corasick automaton.

Texts are tokenized into words (runs of ASCII letters, digits and any non-ASCII characters), with
A-Z lowercased. The automaton indexes every benchmark n-gram and scans each document once, without
a shuffle. If the automaton would not fit in worker memory, the benchmark is processed in chunks.
The result is the same, and only the hits are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from postlake.llm.arrays import lengths_to_bounds, concat_ranges
from postlake.llm.batches import with_computed_fields
from postlake.llm.characters import character_bounds
from postlake.llm.rows import columns_except, join_annotations
from postlake.llm.words import NOT_ALPHANUMERIC, Words, split_words
from postlake.operators.columns import unused_name
from postlake.operators.joins import Lookup
from postlake.operators.ranking import with_running_total
from postlake.schemas import LONG, extend_schema, record
from postlake.workspace import materialize, materialize_with_metrics

WINDOW_WORDS = 10
# The automaton is broadcast to every worker and uses up to 400 bytes per byte of benchmark text.
MAX_BENCHMARK_BYTES = 4 << 20

# Zero-based code point offsets into the original text; ``end`` is exclusive.
SPAN = record(start=LONG, end=LONG)


@dataclass(frozen=True)
class _Normalised:
    """A batch of texts as one string of space-enclosed words, with one character per byte."""

    words: Words
    string: str
    # Offsets of the space before each word, and of the trailing space.
    spaces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Normalised":
        words = split_words(texts, NOT_ALPHANUMERIC)
        lengths = words.ends - words.starts + 1
        spaces = lengths_to_bounds(lengths)
        joined = np.append(
            words.data[concat_ranges(words.starts - 1, lengths)], np.uint8(0)
        )
        joined[spaces] = ord(" ")
        return cls(words, joined.tobytes().decode("latin-1"), spaces)

    def between(self, start: int, end: int) -> str:
        """Return a word range with its enclosing spaces, so that only whole words match."""
        return self.string[self.spaces[start] : self.spaces[end] + 1]

    def original_spans(
        self, row: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        """Map the word ranges of one row to code point spans in its original text."""
        text_start, text_end = self.words.text_bounds[row : row + 2]
        char_offsets = (
            character_bounds(self.words.data[text_start:text_end]) + text_start
        )
        byte_spans = np.stack(
            [self.words.starts[starts], self.words.ends[ends - 1]], axis=1
        )
        return list(map(tuple, np.searchsorted(char_offsets, byte_spans).tolist()))


def _build_automaton(items: pa.Table, window_words: int) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the items that contain it."""
    texts = _Normalised.of(items["text"].combine_chunks())
    items_by_ngram: dict[str, set] = defaultdict(set)
    for item_id, (first, end) in zip(
        items["item_id"].to_pylist(), pairwise(texts.words.bounds)
    ):
        if length := min(window_words, end - first):
            for start in range(first, end - length + 1):
                items_by_ngram[texts.between(start, start + length)].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in items_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_rows(automaton: ahocorasick.Automaton, texts: _Normalised) -> Iterator[tuple]:
    """Yield each text's word count, hit word count, item ids, code point spans and word spans."""
    for row, (first, end) in enumerate(pairwise(texts.words.bounds.tolist())):
        matches = (
            list(automaton.iter(texts.between(first, end))) if len(automaton) else []
        )
        if not matches:
            yield end - first, 0, [], [], []
            continue
        end_offsets, payloads = zip(*matches)
        lengths, item_id_sets = zip(*payloads)
        spaces = texts.spaces[first : end + 1]
        ends = np.searchsorted(spaces, spaces[0] + np.array(end_offsets))
        n_starts, n_ends = (
            np.bincount(i, minlength=len(spaces)) for i in (ends - lengths, ends)
        )
        is_hit = np.cumsum(n_starts - n_ends) > 0
        word_spans = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        char_spans = texts.original_spans(row, *(first + word_spans.T))
        item_ids = sorted(frozenset().union(*set(item_id_sets)))
        yield end - first, is_hit.sum(), item_ids, char_spans, list(
            map(tuple, word_spans.tolist())
        )


def _scan(
    automaton: ahocorasick.Automaton, n_fields: int, texts: pa.Array
) -> list[tuple]:
    return list(zip(*_scan_rows(automaton, _Normalised.of(texts))))[:n_fields]


def _scan_documents(
    docs: DataFrame, automaton: Broadcast, fields: StructType
) -> DataFrame:
    return with_computed_fields(
        docs, col("text"), fields, lambda: partial(_scan, automaton.value, len(fields))
    )


def _broadcast_automaton(items: DataFrame, window_words: int) -> Broadcast:
    automaton = _build_automaton(
        items.select("item_id", "text").toArrow(), window_words
    )
    return items.sparkSession.sparkContext.broadcast(automaton)


def _item_bytes() -> Column:
    return octet_length(concat_ws("", col("item_id").cast("string"), "text"))


def _split_benchmark(items: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Split a benchmark into chunks, each of which may exceed ``chunk_bytes`` by under one item."""
    summed = with_running_total(
        items.withColumn("all", lit(0)), ["all"], ["text"], _item_bytes()
    )
    chunk = expr(f"(running_total - 1) div {chunk_bytes}")
    chunked, metrics = materialize_with_metrics(
        summed.withColumn("part", chunk), last=F.max("part")
    )
    return (chunked.filter(col("part") == i) for i in range(metrics["last"] + 1))


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge hits from multiple passes by ``digest``, combining overlapping or adjacent spans.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """

    def collect_sorted(name: str) -> Column:
        return sort_array(flatten(collect_list(name)))

    endpoints = hits.groupBy("digest").agg(
        array_distinct(collect_sorted("item_ids")).alias("item_ids"),
        collect_sorted("hit_words.start").alias("first"),
        collect_sorted("hit_words.end").alias("after"),
        collect_sorted("hit_spans.start").alias("start"),
        collect_sorted("hit_spans.end").alias("end"),
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(get("first", index) > get("after", index - 1), lit(True))

    starts = F.filter(arrays_zip("first", "start"), lambda _, i: has_gap_before(i))
    ends = F.filter(arrays_zip("after", "end"), lambda _, i: has_gap_before(i + 1))
    lengths = zip_with(starts, ends, lambda a, b: b["after"] - a["first"])
    spans = zip_with(starts, ends, lambda a, b: struct(a["start"], b["end"]).cast(SPAN))
    n_hit = aggregate(lengths, lit(0).cast("long"), lambda total, n: total + n)
    merged = struct(n_hit.alias("n_hit"), "item_ids", spans.alias("hit_spans"))
    return endpoints.select("digest", merged.alias("found"))


def _scan_in_passes(
    docs: DataFrame,
    items: DataFrame,
    fields: StructType,
    window_words: int,
    chunk_bytes: int,
) -> DataFrame:
    """Scan the documents once per benchmark chunk, keeping one automaton in memory at a time."""
    text_digest = unhex(sha2("text", 256))
    texts = docs.select(text_digest.alias("digest"), "text")

    def find_chunk_hits(chunk: DataFrame) -> DataFrame:
        automaton = _broadcast_automaton(chunk, window_words)
        hits = _scan_documents(
            texts, automaton, extend_schema(fields, hit_words=ArrayType(SPAN))
        )
        materialized = materialize(hits.filter("n_hit > 0").drop("text").distinct())
        automaton.destroy()
        return materialized

    hits = reduce(
        DataFrame.union, map(find_chunk_hits, _split_benchmark(items, chunk_bytes))
    )
    digest_col = unused_name(docs, "digest")
    hits_col = unused_name(docs, "found")
    hits_lookup = Lookup(_merge_hits(hits).toDF(digest_col, hits_col), [digest_col])
    defaults = _scan_documents(
        docs, _broadcast_automaton(items.limit(0), window_words), fields
    )
    joined = join_annotations(
        defaults.withColumn(digest_col, text_digest), hits_lookup, "left"
    )
    hit_fields = ("n_hit", "item_ids", "hit_spans")
    filled = joined.withColumns({f: coalesce(col(hits_col)[f], f) for f in hit_fields})
    return filled.select(*columns_except(defaults))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with the n-gram overlap between its ``text`` and a benchmark.

    The benchmark has an ``item_id`` and ``text_columns``, such as a question and an answer. Each
    text is split into n-grams of ``window_words`` words; a shorter text is a single n-gram. Adds
    or replaces the columns ``n_words``; ``n_hit``, the number of words covered by a matched
    n-gram; the sorted ``item_ids`` of those n-grams; and ``hit_spans``, the offsets of each run of
    matched words in the original text.

    Null text has no words in either input. Rows sharing an ``item_id`` form one item; an item with
    a null id still matches but is omitted from ``item_ids``. Duplicate documents are preserved. An
    empty benchmark matches nothing. A benchmark larger than ``max_benchmark_bytes`` costs an extra
    document scan per chunk of that size; only a single text over the limit raises ``ValueError``.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    items = benchmark.select("item_id", explode(array(*text_columns)).alias("text"))
    items = items.filter(col("text") != "").distinct()
    n_bytes, longest = items.agg(F.sum(_item_bytes()), F.max(_item_bytes())).first()
    if (longest or 0) > max_benchmark_bytes:
        raise ValueError(
            f"one benchmark text has {longest} bytes; split it or raise the limit"
        )
    fields = record(
        n_words=LONG,
        n_hit=LONG,
        item_ids=ArrayType(items.schema["item_id"].dataType),
        hit_spans=ArrayType(SPAN),
    )
    if (n_bytes or 0) > max_benchmark_bytes:
        return _scan_in_passes(docs, items, fields, window_words, max_benchmark_bytes)
    return _scan_documents(docs, _broadcast_automaton(items, window_words), fields)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped = docs.select("text", struct(*columns_except(docs)).alias("row"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )
