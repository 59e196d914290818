"""HTML parser that strips markup and extracts text lines with their enclosing block elements.

Any input, including malformed HTML, is parsed in a single linear-time pass.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Tags grouped by their role in the page layout.
_RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("html body main article section div td center".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label svg template object canvas "
    "video audio".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 br hr pre blockquote ul ol li dl dt dd table caption tr th figure "
    "figcaption address details summary fieldset hgroup nav header footer aside form menu "
    "dialog".split()
)
# Elements whose end tag is optional before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd tr td th".split())

# ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert "
    "alertdialog".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead footer copyright sidebar side aside rail widget related recommended "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login "
    "share sharing social comment comments reply replies discussion responses".split()
)
# Tokens after these, as in "has-comments" or "tag-social", do not identify the element's role.
_QUALIFIERS = frozenset("has with without no tag category".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with statistics aggregated over its subtree."""

    tag: str
    parent: "Element | None"
    css_class: str = ""
    # Whether the tag or attributes mark it as boilerplate, such as a menu, ad or hidden element.
    is_furniture: bool = False
    n_lines: int = 0
    n_chars: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block-level tags, with whitespace collapsed."""

    text: str
    n_link_chars: int
    block: Element


def _tokenize_class_and_id(class_and_id: str) -> Iterator[str]:
    """Yield the lowercase tokens of each class name or id, up to its first qualifier."""
    for name in class_and_id.split():
        tokens = map(str.lower, _NAME_PART.findall(name))
        yield from takewhile(lambda token: token not in _QUALIFIERS, tokens)


def _classify_element(tag: str, attribute_text: str) -> tuple[str, bool]:
    """Return an element's CSS class and whether its tag or attributes mark it as boilerplate."""
    if not attribute_text:
        return "", tag in _BOILERPLATE_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    css_class = attrs.get("class", "")
    # Classes on top-level elements describe the whole page, as in "sidebar-left", so skip them.
    check_names = tag in _BLOCK_TAGS and tag not in ("html", "body", "main")
    tokens = (
        _tokenize_class_and_id(f"{css_class} {attrs.get('id', '')}")
        if check_names
        else ()
    )
    return css_class, (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        or not _BOILERPLATE_NAMES.isdisjoint(tokens)
    )


class Page:
    """A parsed HTML page, with its ``lines`` and ``elements`` in document order."""

    def __init__(self, markup: str):
        self.lines: list[Line] = []
        self.elements = [Element("html", None)]
        self._blocks = self.elements[:]
        self._open_blocks: Counter[str] = Counter()
        # The open inline element whose text is suppressed, and the nesting depth of its tag.
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self._blocks[0]
        self._in_link = False
        self._texts: list[str] = []
        self._n_link_chars = 0
        self._read(markup)

    def _read(self, markup: str) -> None:
        position = 0
        while match := _TAG.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            closing_slash, name, attributes = match.groups()
            tag = (name or "").lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"(?i)</{tag}[\s/>]").search(markup, position)
                position = end_tag.start() if end_tag else len(markup)
            elif tag:
                self._start(tag, attributes)
        self._add_text(markup[position:])
        self._end_line()
        while len(self._blocks) > 1:
            self._close_block()

    def _add_text(self, raw: str) -> None:
        if raw and not self._muted_depth:
            self._texts.append(text := html.unescape(raw))
            self._n_link_chars += self._in_link and len(text.strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            block = self._blocks[-1]
            self.lines.append(Line(text, self._n_link_chars, block))
            block.n_lines += 1
            block.n_chars += len(text)
        self._texts, self._n_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        css_class, is_boilerplate = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            if self._blocks[-1].tag == "p":
                self._close_block()
            if tag in _IMPLICITLY_CLOSED_TAGS and self._blocks[-1].tag == tag:
                self._close_block()
            block = Element(tag, self._blocks[-1], css_class, is_boilerplate)
            block.has_headline = tag in ("h1", "main")
            self.elements.append(block)
            self._blocks.append(block)
            self._open_blocks[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif attributes.endswith("/"):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif is_boilerplate:
            self._muted_tag, self._muted_depth, self._muted_in = (
                tag,
                1,
                self._blocks[-1],
            )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            target_depth = self._open_blocks[tag] - 1
            while self._open_blocks[tag] > target_depth >= 0:
                self._close_block()
        elif tag == "a":
            self._in_link = False
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1

    def _close_block(self) -> None:
        """Close the innermost block and any unclosed inline elements within it."""
        block = self._blocks.pop()
        self._open_blocks[block.tag] -= 1
        block.parent.n_lines += block.n_lines
        block.parent.n_chars += block.n_chars
        block.parent.has_headline |= block.has_headline
        self._in_link = False
        if block is self._muted_in:
            self._muted_depth = 0
