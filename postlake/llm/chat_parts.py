"""Typed chat message content parts, and a visitor that flattens them to text and placeholders."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
)

from postlake.schemas import DOUBLE, INT, STRING, record

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"
# Fallback kind for unknown part types, so that their URI is preserved.
DEFAULT_PART_KIND = "attachment"

# ``type`` is the discriminator that determines which other fields apply.
PART = record(
    type=STRING,
    text=STRING,
    uri=STRING,
    width=INT,
    height=INT,
    seconds=DOUBLE,
    pages=INT,
)


def content_part(kind: str, **fields: Column) -> Column:
    """Build a ``PART`` struct, filling unspecified fields with null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(values.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in PART)
    )


def control_token(name: str) -> str:
    """Format a control token. Escaped text never contains one."""
    return f"<|{name}|>"


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that starts ``<|``, or could once parts are concatenated.

    A ``<`` followed by a backslash is also escaped, so that :func:`unescape` is unambiguous.
    """
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


class PartVisitor(ABC):
    """Builds a single column expression with a branch for each part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null part or type is treated as text."""
        kind = coalesce(part["type"], lit(TEXT))
        return (
            when(kind == TEXT, self.visit_text(part))
            .when(kind == IMAGE, self.visit_image(part))
            .when(kind == AUDIO, self.visit_audio(part))
            .when(kind == DOCUMENT, self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Handle a text part, which has ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, which has ``uri`` and ``pages``."""

    @abstractmethod
    def visit_other(self, part: Column) -> Column:
        """Handle a part of an unknown type."""


def _ceil_units(amount: Column) -> Column:
    """Round up to an integer. Null, non-positive or out-of-range values default to 1."""
    return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part to its ``rendered`` text, ``kind``, ``uri`` and expanded ``n_tokens``.

    An attachment renders as a single placeholder, which a model expands to many tokens. The fields
    configure that expansion. Token counts for text are estimated from its byte length.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    text_bytes_per_token: float = 4.0

    def visit_text(self, part: Column) -> Column:
        rendered = escape(part["text"])
        n_tokens = ceil(octet_length(part["text"]) / self.text_bytes_per_token)
        return self._flat(rendered, TEXT, lit(None), coalesce(n_tokens, lit(0)))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder(
            part, IMAGE, least(n_cols * n_rows, lit(self.max_image_tokens))
        )

    def visit_audio(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["seconds"] * self.audio_tokens_per_second)
        return self._placeholder(part, AUDIO, n_tokens)

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            part, DOCUMENT, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def visit_other(self, part: Column) -> Column:
        return self._placeholder(part, DEFAULT_PART_KIND, lit(1))

    def _placeholder(self, part: Column, kind: str, n_tokens: Column) -> Column:
        return self._flat(lit(control_token(kind)), kind, part["uri"], n_tokens)

    @staticmethod
    def _flat(rendered: Column, kind: str, uri: Column, n_tokens: Column) -> Column:
        return struct(
            rendered.alias("rendered"),
            lit(kind).alias("kind"),
            uri.cast("string").alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )
