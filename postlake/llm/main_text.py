"""Main text extraction from web pages, based on line block distribution.

With markup stripped, a page is a list of lines in which the article forms a dense region. Text
length over a sliding window of lines rises sharply at its start and drops to zero at its end
(Chen, "General web page text extraction based on line block distribution function").

Source line breaks are meaningless in minified pages, so lines are split at block-level tags and
blank lines are inserted between containers. Menus, ads and other elements marked as boilerplate
are stripped along with the markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from postlake.llm.batches import with_computed_fields
from postlake.llm.html_lines import CONTAINER_TAGS, Element, Line, Page
from postlake.schemas import LONG, STRING, record

MAIN_TEXT = record(text=STRING, n_chars=LONG)

WINDOW_LINES = 3
# Characters a window needs to start a region, capped at half the page's largest window total.
SURGE_THRESHOLD_CHARS = 80


class _ElementContext(NamedTuple):
    """State that an element inherits from its ancestors."""

    is_furniture: bool
    container: Element
    article: Element | None
    # Within an article's header, only the headline counts as main text.
    in_article_header: bool = False


@dataclass(frozen=True)
class _TextRegion:
    """A dense run of consecutive lines within a single container."""

    lines: list[Line]
    place: _ElementContext

    @property
    def weight(self) -> int:
        return sum(map(_length, self.lines))

    @property
    def has_headline(self) -> bool:
        return any(line.block.tag == "h1" for line in self.lines)


def _build_element_contexts(page: Page) -> dict[Element, _ElementContext]:
    root, *elements = page.elements
    contexts = {root: _ElementContext(False, root, None)}
    for element in elements:
        parent_context = contexts[element.parent]
        # Some sites wrap the whole page in a form, or in a class such as "with-sidebar".
        wraps_page = element.has_headline and 2 * element.n_chars > root.n_chars
        is_page_wrapper = wraps_page and (
            element.tag in CONTAINER_TAGS or element.tag == "form"
        )
        is_article = element.tag == "article"
        is_article_header = (
            element.tag == "header" and parent_context.article is not None
        )
        is_container = element.tag in CONTAINER_TAGS and (
            element.n_lines > 1 or element.tag == "main"
        )
        contexts[element] = _ElementContext(
            parent_context.is_furniture
            or (element.is_furniture and not (is_page_wrapper or is_article_header)),
            element if is_container or is_article else parent_context.container,
            element if is_article else parent_context.article,
            parent_context.in_article_header or is_article_header,
        )
    return contexts


def _length(line: Line | None) -> int:
    """Return the line length excluding links, boosted so any headline can start a region."""
    if line is None:
        return 0
    return max(
        len(line.text) - line.n_link_chars,
        SURGE_THRESHOLD_CHARS * (line.block.tag == "h1"),
        1,
    )


def _get_candidate_lines(
    page: Page, contexts: dict[Element, _ElementContext]
) -> list[Line | None]:
    """Return candidate main text lines, with a full window of blank lines between containers."""
    lines: list[Line | None] = []
    for line in page.lines:
        context = contexts[line.block]
        is_link = 2 * line.n_link_chars > len(line.text) and line.block.tag not in (
            "p",
            "h1",
        )
        if (
            context.is_furniture
            or is_link
            or (context.in_article_header and line.block.tag != "h1")
        ):
            continue
        if lines and contexts[lines[-1].block].container is not context.container:
            lines += [None] * WINDOW_LINES
        lines.append(line)
    return lines


def find_region_bounds(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Yield (start, end) line indices, from a window reaching the threshold to the next empty one."""
    window_totals = [
        sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lengths) + 1)
    ]
    threshold = min(SURGE_THRESHOLD_CHARS, max(window_totals) / 2)
    start = None
    for i, total in enumerate(window_totals):
        if start is None and total >= threshold and i < len(lengths) and lengths[i]:
            start = i
        elif start is not None and not total:
            yield start, i
            start = None


def _is_label(line: Line) -> bool:
    """Return whether a line is short and not marked up as a paragraph, heading or list item."""
    return line.block.tag in CONTAINER_TAGS and len(line.text) < SURGE_THRESHOLD_CHARS


def _find_text_regions(
    lines: list[Line | None], contexts: dict[Element, _ElementContext]
) -> Iterator[_TextRegion]:
    # Inside an <article> element, any line can start a region.
    lengths = [
        _length(line)
        + SURGE_THRESHOLD_CHARS * bool(line and contexts[line.block].article)
        for line in lines
    ]
    for start, end in find_region_bounds(lengths):
        # Extend the region backward to include short leading paragraphs.
        while start and lines[start - 1] and not _is_label(lines[start - 1]):
            start -= 1
        yield _TextRegion(lines[start:end], contexts[lines[start].block])


def _select_main_region(regions: list[_TextRegion]) -> _TextRegion:
    """Select the region with the most text, preferring those in an article or with a headline."""
    articles_with_headline = {
        region.place.article for region in regions if region.has_headline
    } - {None}

    def score_region(region: _TextRegion) -> tuple:
        article = region.place.article
        has_headline_and_body = region.has_headline and len(region.lines) > 1
        return article in articles_with_headline, region.weight * (
            4 if article or has_headline_and_body else 1
        )

    return max(regions, key=score_region)


def _is_article_continuation(
    region: _TextRegion,
    main_region: _TextRegion,
    contexts: dict[Element, _ElementContext],
) -> bool:
    """Return whether a region is part of the main article, e.g. text after a callout or image."""
    if main_region.place.article or region.place.article:
        return region.place.article is main_region.place.article
    container = region.place.container
    main_container = main_region.place.container
    if container is main_container or not container.parent:
        return container is main_container
    is_matching_sibling = (container.parent, container.tag, container.css_class) == (
        main_container.parent,
        main_container.tag,
        main_container.css_class,
    )
    is_nested = contexts[
        container.parent
    ].container is main_container and main_container.tag not in ("html", "body")
    return is_nested or (
        is_matching_sibling
        and bool(main_container.css_class or main_container.tag == "section")
    )


def main_text(markup: str) -> str:
    """Return the text blocks of a page's article, joined by spaces."""
    page = Page(markup)
    contexts = _build_element_contexts(page)
    regions = list(_find_text_regions(_get_candidate_lines(page, contexts), contexts))
    if not regions:
        return ""
    main_region = _select_main_region(regions)
    selected_indices = [
        i
        for i, region in enumerate(regions)
        if _is_article_continuation(region, main_region, contexts)
    ]
    lines = [line for i in selected_indices for line in regions[i].lines]
    if selected_indices[0] and not any(
        regions[i].has_headline for i in selected_indices
    ):
        lines = [
            line
            for line in regions[selected_indices[0] - 1].lines
            if line.block.tag == "h1"
        ] + lines
    return " ".join(line.text for line in lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars``.

    Character references are decoded and whitespace is collapsed. The text is empty if the page is
    null, empty or has no article. Existing columns with the same names are replaced, and duplicate
    rows are preserved. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [main_text(markup or "") for markup in html_batch.to_pylist()]
        return texts, list(map(len, texts))

    return with_computed_fields(
        pages, make_valid_utf8(col("html")), MAIN_TEXT, lambda: extract_batch
    )
