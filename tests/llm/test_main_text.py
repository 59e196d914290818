"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.main_text import extract_main_text, main_text, find_region_bounds
from tests.comparing import assert_rows

FIRST_PARAGRAPH = "The first paragraph of the article is long enough to be taken for real prose by anyone."
SECOND_PARAGRAPH = "The second paragraph goes on about the same matter, and at much the same length again."
NOISE = "This is no part of the article, although it is a whole sentence and no short one either."
LINKS = "<ul>" + '<li><a href="/x">Another page</a></li>' * 6 + "</ul>"
ARTICLE = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"Title {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
COMMENT = f"<div><div>A reader</div><p>{NOISE}</p></div>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav>"
    f"<main><article>{ARTICLE}</article></main><aside>{NOISE * 9}</aside><footer>{NOISE}</footer>",
    "named divs": f'<div id="topNav">{NOISE}</div><div class="post">{ARTICLE}</div>'
    f'<div class="user-comments">{COMMENT * 20}</div><div class="cookie_bar">{NOISE}</div>',
    "anonymous divs": f"<div>{LINKS}</div><div>{NOISE}</div><div><div>{ARTICLE}</div>"
    f"<div>{COMMENT * 20}</div></div><div><p>{NOISE}</p><p>Imprint</p></div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{FIRST_PARAGRAPH}<br>Yes.<br><br>{SECOND_PARAGRAPH}"
    f"<td>{NOISE}</table>",
    "interrupted": f'<div><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{NOISE}</div><p>Yes.</p>'
    f"{LINKS}<form><p>{NOISE}</p><button>Send</button></form><p>{SECOND_PARAGRAPH}</p></div>",
    "a div per paragraph": f"<div>{NOISE}</div><div><h1>Title</h1><div>{FIRST_PARAGRAPH}</div>"
    f"<div><p>Yes.</p></div><div>{SECOND_PARAGRAPH}</div></div>",
    "two parts": f'<div class="part"><h1>Title</h1><p>{FIRST_PARAGRAPH}</p></div><div>{NOISE}</div>'
    f'<div class="part"><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div>',
    "headline apart": f"<div><h1>Title</h1><div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div></div>",
    "wrapped in a form": f'<form><div class="with-sidebar">{ARTICLE}</div></form>',
    "classes that only describe": f'<article class="post has-comments tag-social">{ARTICLE}</article>'
    f'<div class="comments has-replies">{COMMENT * 20}</div>',
    "wrapper named for its neighbour": f'<div id="contentWithSidebar">{ARTICLE}</div>'
    f'<div class="sidebar-with-ads">{NOISE * 20}</div>',
    "header of the article": f"<header><h1>Site</h1></header><article><header><h1>Title</h1>"
    f"<p>By a writer</p></header><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></article>",
    "comments as articles": f"<article>{ARTICLE}<article><p>{NOISE * 9}</p></article></article>",
    "code and hidden text": f'<title>{NOISE}</title><script>a = "</p>{NOISE}"</script>'
    f'<!-- <p>{NOISE} --><article title="a > b">{ARTICLE}<p hidden>{NOISE}</p>'
    f'<span style="display: none"><span>a</span>b</span><svg/><style>p {{}}</style>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == EXPECTED


def test_handles_inline_markup_entities_and_whitespace():
    page = (
        "<article><P>a<b>b</b> &lt;i&gt; &amp;amp; &#233;\n\t 1 < 2<br>next</article>"
    )
    assert main_text(page) == "ab <i> &amp; é 1 < 2 next"


def test_region_bounds_follow_text_density_changes():
    lengths = [5, 0, 0, 0, 30, 90, 0, 4, 0, 0, 0, 9, 9, 0, 0, 0, 100]
    assert list(find_region_bounds(lengths)) == [(4, 8), (16, 17)]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&", "<p>", "</p>", "<div", "</div>", "<!--", "<h1>"]
        )
    )
)
@settings(deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>word ", "<a b='", "<", "<p x=y ", "</div><p>word"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * 50_000)
    assert time.perf_counter() - start < 10


def test_handles_edge_cases_and_empty_table(spark):
    rows = [(1, None), (2, ""), (None, "<nav>menu</nav>"), *[(3, "<p>é😀</p>")] * 2]
    rows.append((4, f"<p>{FIRST_PARAGRAPH}</p>" * 30_000))
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "7 TEXT"
    )
    long_text = " ".join([FIRST_PARAGRAPH] * 30_000)
    expected = [(1, "", 0), (2, "", 0), (None, "", 0), (4, long_text, len(long_text))]
    assert_rows(extract_main_text(pages).drop("html"), expected + [(3, "é😀", 2)] * 2)
    assert_rows(extract_main_text(pages.filter("page_id < 0")), [])
