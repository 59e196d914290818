"""License detection with MinHash LSH, using only built-in Spark functions.

MinHash signatures are computed over sliding windows of each text. Their band keys are joined to an
index of all template windows of the same length. Each candidate template is then verified by exact
containment: the fraction of its word shingles that appear in the document.

Short *notices* must match in full, since one word can change their meaning. Long *passages*
tolerate edits. Each kind has its own window size and enough bands to meet its recall guarantee.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postlake.llm.license_texts import COMMON_TEMPLATES, LicenseTemplate
from postlake.llm.rows import join_annotations
from postlake.operators.columns import single_row_df, with_column_once
from postlake.operators.joins import Lookup
from postlake.workspace import materialize_with_metrics

SHINGLE_WORDS = 3
# Minimum shingle count for a template to be a passage, and the percentage that must match.
PASSAGE_SHINGLES = 64
PASSAGE_PERCENT = 80
# False negative bound: the probability that a match's best window shares no band with its template.
MISS_PROBABILITY = 1e-3
# Limits the broadcast band index to about two million rows.
MAX_TEMPLATE_CHARACTERS = 500_000

_LOW_32_BITS_MASK = (1 << 32) - 1
_LONG_WINDOW = -1


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters for sliding windows of shingles with 50% overlap.

    ``least_similarity`` is the guaranteed minimum Jaccard similarity between the best window of a
    match and some window of the template. Each band holds two MinHash values.
    """

    window: int
    least_similarity: float

    @property
    def stride(self) -> int:
        """The offset between consecutive windows, in shingles."""
        return self.window // 2

    @property
    def n_bands(self) -> int:
        """The minimum band count that keeps the false negative rate within ``MISS_PROBABILITY``."""
        return math.ceil(math.log(MISS_PROBABILITY, 1 - self.least_similarity**2))

    def bands(self) -> Column:
        """Return one deterministic value per band, packing its two 32-bit hash multipliers."""
        random_bits = random.Random(self.window).getrandbits
        return lit(
            [
                (random_bits(31) | 1) << 32 | random_bits(31) | 1
                for _ in range(self.n_bands)
            ]
        )

    def band_key(self) -> Column:
        """Build a join key from ``band`` and its two MinHash values over ``s0``, ``s1``, etc."""

        def minhash_sql(multiplier: str) -> str:
            hashes = (
                f"s{i} * {multiplier} & {_LOW_32_BITS_MASK}" for i in range(self.window)
            )
            return f"least({', '.join(hashes)})"

        first = minhash_sql("shiftright(band, 32)")
        second = minhash_sql(f"(band & {_LOW_32_BITS_MASK})")
        return expr(f"shiftleft({first}, 32) ^ {second} ^ band")


# A single-shingle notice fills half a window; any longer notice fills a whole window.
NOTICES = LshBanding(window=2, least_similarity=1 / 2)
# If 80% of 64+ shingles match in position, some window has an intersection of 10 and a union of 22.
PASSAGES = LshBanding(window=16, least_similarity=10 / 22)


def _tokenize(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _shingles(combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each shingle of the ``words`` column, preserving text order."""
    first_words = F.slice(
        "words", 1, greatest(size("words") - SHINGLE_WORDS + 1, lit(0))
    )

    def build_shingle(first_word: Column, index: Column) -> Column:
        return combine(
            first_word, *(get("words", index + i) for i in range(1, SHINGLE_WORDS))
        )

    return transform(first_words, build_shingle)


def _exact_shingles() -> Column:
    return _shingles(partial(concat_ws, " "))


def _with_shingle_hashes(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words`` and add the shingle ``hashes``."""
    tokenized = df.withColumn("words", _tokenize("text"))
    return with_column_once(tokenized, "hashes", _shingles(xxhash64))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    array_df = single_row_df(
        spark, listed=lit([list(template) for template in templates])
    )
    template_rows = array_df.select(posexplode("listed")).selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS text"
    )
    template_table, metrics = materialize_with_metrics(
        _with_shingle_hashes(template_rows).select(
            "template",
            "license",
            "hashes",
            array_distinct(_exact_shingles()).alias("wanted"),
            (size("hashes") >= PASSAGE_SHINGLES).alias("is_passage"),
        ),
        fewest=F.min(size("hashes")),
    )
    if not metrics["fewest"]:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    return template_table


def _band_keys(spans: DataFrame, windows: Column) -> DataFrame:
    """Explode each ``span`` into one row per window and band, with the band ``key``.

    A span is one long window. Each element of ``windows`` is either ``_LONG_WINDOW``, for the whole
    span, or the start offset of a short window within it.
    """

    def build_shingle_columns(start: Column | int, indices: range) -> dict[str, Column]:
        return {
            f"s{i}": coalesce(get("span", start + i), lit(1)).bitwiseAND(
                _LOW_32_BITS_MASK
            )
            for i in indices
        }

    is_long = col("window") == _LONG_WINDOW
    start = when(is_long, 0).otherwise(col("window"))
    return (
        spans.withColumns(
            build_shingle_columns(0, range(NOTICES.window, PASSAGES.window))
        )
        .withColumn("window", explode(windows))
        .withColumns(build_shingle_columns(start, range(NOTICES.window)))
        .withColumn(
            "band", explode(when(is_long, PASSAGES.bands()).otherwise(NOTICES.bands()))
        )
        .withColumn(
            "key", when(is_long, PASSAGES.band_key()).otherwise(NOTICES.band_key())
        )
    )


def _build_band_index(templates: DataFrame) -> DataFrame:
    """Return distinct (``key``, ``template``) pairs for the windows at every shingle offset."""
    is_passage = col("is_passage")
    window_size = when(is_passage, PASSAGES.window).otherwise(NOTICES.window)
    # Pad short templates by repeating the first shingle, which leaves the shingle set unchanged.
    padded_hashes = concat(
        "hashes", array_repeat(get("hashes", 0), window_size - size("hashes"))
    )
    spans = (
        templates.withColumn("hashes", padded_hashes)
        .withColumn(
            "first", explode(sequence(lit(1), size("hashes") - window_size + 1))
        )
        .select(
            "template",
            "is_passage",
            F.slice("hashes", "first", window_size).alias("span"),
        )
    )
    template_window = array(when(is_passage, _LONG_WINDOW).otherwise(0))
    return _band_keys(spans, template_window).select("key", "template").distinct()


def _window_keys(texts: DataFrame) -> DataFrame:
    """Return ``document`` and ``key`` for every band of every window.

    Each span row holds one long window and also covers the short windows that start in its first
    half, so row size is independent of text length.
    """
    starts = sequence(lit(1), greatest(size("hashes"), lit(1)), lit(PASSAGES.stride))
    spans = transform(starts, lambda start: F.slice("hashes", start, PASSAGES.window))
    span_rows = _with_shingle_hashes(texts).select(
        "document", explode(spans).alias("span")
    )
    all_windows = lit([_LONG_WINDOW, *range(0, PASSAGES.stride, NOTICES.stride)])
    return _band_keys(span_rows, all_windows).select("document", "key")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` detected in its ``text``.

    ``containment`` is ``n_found / n_shingles``: the fraction of shingles from the license's
    best-matching template found in the text. Words are case-insensitive runs of letters and digits.
    Documents with no match, including null or empty text, produce no rows. Duplicate rows and rows
    sharing an id (including null) are scanned separately and aggregated. Other columns are ignored.

    Only candidate pairs are shuffled. The text is read a second time to verify them.
    """
    template_table = _build_template_table(docs.sparkSession, templates)
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("document"))
    candidate_templates = (
        _window_keys(texts)
        .join(broadcast(_build_band_index(template_table)), "key")
        .groupBy("document")
        .agg(collect_set("template").alias("templates"))
    )
    candidates = join_annotations(texts, Lookup(candidate_templates, ["document"]))
    shingled = candidates.withColumn("words", _tokenize("text")).select(
        "doc_id", _exact_shingles().alias("present"), "templates"
    )
    pairs = shingled.withColumn("template", explode("templates"))
    n_found = size(array_intersect("present", "wanted"))
    min_match_percent = when(col("is_passage"), PASSAGE_PERCENT).otherwise(100)
    return (
        with_column_once(
            pairs.join(broadcast(template_table), "template"), "n_found", n_found
        )
        .withColumn("n_shingles", size("wanted"))
        .filter(100 * col("n_found") >= min_match_percent * col("n_shingles"))
        .withColumn("containment", col("n_found") / col("n_shingles"))
        .groupBy("doc_id", "license")
        .agg(F.max(struct("containment", "n_found", "n_shingles")).alias("best"))
        .select("doc_id", "license", "best.*")
    )
