"""Strict parsing and validation of JSON posts, built on Spark's JSON parser.

``from_json`` ignores trailing content and cannot distinguish ``12`` from ``"12"``. Nearly all posts
are *plain* and take a fast path: one regex verifies that they contain only correctly typed post
fields and no trailing content. For the rest, the input is rewritten to handle both limitations:

* Every string and number is *tagged* with a colon: ``"abc"`` becomes ``":abc"`` and ``12.0``
  becomes ``"12.0:"``. A field read as a string then retains its JSON type and exact literal.
* The input is parsed as the first element of an array whose second element is a sentinel. The
  sentinel is second only if exactly one value precedes it. It is untagged, so it cannot be forged.

Files must match the declared types, while message values are coerced when that is lossless.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from postlake.schemas import (
    BOOLEAN,
    POST,
    POST_COLUMNS,
    POST_NUMERIC_COLUMNS,
    POST_STRING_COLUMNS,
    STRING,
    extend_schema,
    record,
)

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NUMBER_PARTS = r"(\d++)\.?(\d*+)[eE]?(.*)"

# Numeric fields in a plain post are below two billion, so they are valid for files and messages.
_PLAIN_COUNT = rf'"(?:{"|".join(POST_NUMERIC_COLUMNS)})": ?(?:-?1?\d{{1,9}}|null)'
_PLAIN_TEXT = rf'"(?:{"|".join(POST_STRING_COLUMNS)})": ?(?:"{_STRING_CONTENT}"|null)'
_PLAIN_POST = rf"\A\{{(?:(?:{_PLAIN_TEXT}|{_PLAIN_COUNT}),? ?)*+\}}\z"

_TAG = ":"
# A number used as an object key is left untagged so that the parser still rejects it.
_SCALAR = rf'(?s)"({_STRING_CONTENT})"?|({_NUMBER})(?!\s*+:)'
# Splits concatenated arrays: matches through a ``]`` that is outside strings and followed by ``[``.
_ARRAY_TEXT = rf'(?s)(?:"{_STRING_CONTENT}"?|[^"\]]++|\](?!\s*+\[))*+\]?'
_END_SENTINEL = '{"end":true}'
_TAGGED_POST = record(**{_TAG + name: STRING for name in POST_COLUMNS}, end=BOOLEAN)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_Conversion = Callable[[Column], Column]


def _let(value: Column, func: _Conversion) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), func)[0]


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, returning null instead of a partial result for corrupt records."""
    return _let(
        from_json(text, extend_schema(schema, unparsed=STRING), _STRICT_JSON_OPTIONS),
        lambda parsed: when(parsed["unparsed"].isNull(), parsed.dropFields("unparsed")),
    )


def _parse_plain_post(text: Column) -> Column:
    return when(text.rlike(_PLAIN_POST), _parse_strict(text, POST))


def _parse_with_sentinel(text: Column, element_type: DataType, sentinel: str) -> Column:
    tagged = regexp_replace(text, _SCALAR, f'"$2{_TAG}$1"')
    wrapped = concat(lit('{"values":['), tagged, lit(f",{sentinel}]}}"))
    return _parse_strict(wrapped, record(values=ArrayType(element_type)))["values"]


def _parse_object(text: Column, convert: _Conversion) -> Column:
    """Parse exactly one standard JSON object and convert the tagged post, or return null."""
    return _let(
        _parse_with_sentinel(text, _TAGGED_POST, _END_SENTINEL),
        lambda values: when(
            get(values, 1)["end"] & get(values, 0).isNotNull(), convert(values[0])
        ),
    )


def _parse_array(text: Column, convert: _Conversion) -> Column:
    """Parse exactly one standard JSON array and convert each tagged post, or return null."""
    return _let(
        _parse_with_sentinel(text, ArrayType(_TAGGED_POST), f"[{_END_SENTINEL}]"),
        lambda values: when(
            get(get(values, 1), 0)["end"], transform(values[0], convert)
        ),
    )


def _extract_string(value: Column) -> Column:
    return when(value.startswith(_TAG), substr(value, lit(2)))


def _extract_literal(value: Column) -> Column:
    return substring_index(value, _TAG, 1)


def _coerce_to_string(value: Column) -> Column:
    return coalesce(
        _extract_string(value), when(value.rlike(r"\A[^{\[]"), _extract_literal(value))
    )


def _extract_integer(value: Column) -> Column:
    return _extract_literal(value).try_cast("long")


def _is_whole(number: Column) -> Column:
    """Return whether a JSON number is integral, checking its digits to avoid rounding errors."""
    integer, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, n) for n in (1, 2, 3)
    )
    n_digits = length(rtrim(concat(integer, fraction), lit("0")))
    shift = coalesce(exponent.try_cast("double"), lit(0))
    return (n_digits == 0) | (n_digits <= length(integer) + shift)


def _coerce_to_int32(value: Column) -> Column:
    text = _coerce_to_string(value)
    double_value = when(text.rlike(rf"\A{_NUMBER}\z"), text.try_cast("double"))
    int_value = when(_is_whole(text), double_value.try_cast("int"))
    return coalesce(text.try_cast("int"), int_value).cast("long")


def _convert_fields(tagged: Column, to_int: _Conversion, to_str: _Conversion) -> Column:
    """Return a struct of the ten post fields, with null for values that fail conversion."""
    fields = (
        (to_int if name in POST_NUMERIC_COLUMNS else to_str, name)
        for name in POST_COLUMNS
    )
    return struct(
        *(convert(tagged[_TAG + name]).alias(name) for convert, name in fields)
    )


def _any_conversion_failed(
    tagged: Column, post: Column, fields: Sequence[str]
) -> Column:
    return reduce(
        or_, (post[name].isNull() & tagged[_TAG + name].isNotNull() for name in fields)
    )


def _to_typed_post(tagged: Column) -> Column:
    return _let(
        _convert_fields(tagged, _extract_integer, _extract_string),
        lambda post: when(
            tagged.isNotNull() & ~_any_conversion_failed(tagged, post, POST_COLUMNS),
            post,
        ),
    )


def _with_validation_error(tagged: Column, post: Column) -> Column:
    error = when(
        _any_conversion_failed(tagged, post, POST_NUMERIC_COLUMNS), "bad_number"
    )
    return post.withField(
        "flaw",
        error.when(
            _any_conversion_failed(tagged, post, POST_STRING_COLUMNS), "bad_text"
        ),
    )


def _coerce_post(tagged: Column) -> Column:
    return _let(
        _convert_fields(tagged, _coerce_to_int32, _coerce_to_string),
        partial(_with_validation_error, tagged),
    )


def parse_line(text: Column) -> Column:
    """Parse a JSON Lines record into a post, or return null if it is malformed.

    A valid line is exactly one JSON object whose numeric fields are 64-bit integers and whose
    text fields are strings. Any field may be absent or null. Unknown keys are ignored.
    """
    return coalesce(_parse_plain_post(text), _parse_object(text, _to_typed_post))


def parse_array_file(text: Column) -> Column:
    """Parse posts from one or more concatenated JSON arrays, or return null if any is malformed."""
    arrays = array_remove(regexp_extract_all(text, lit(_ARRAY_TEXT), 0), "")
    return _let(
        flatten(transform(arrays, lambda array: _parse_array(array, _to_typed_post))),
        lambda posts: when((text != "") & forall(posts, isnotnull), posts),
    )


def parse_message(payload: Column) -> Column:
    """Parse exactly one JSON object into a post with a ``flaw`` error code, or return null.

    ``12.0`` and ``"12"`` are coerced to 12, and numbers or booleans in text fields to strings.
    ``flaw`` is ``bad_number`` if a numeric field cannot be coerced to a 32-bit integer, else
    ``bad_text`` if a text field contains an object or array, else null.
    """
    plain_post = _let(
        _parse_plain_post(payload), lambda post: post.withField("flaw", lit(None))
    )
    return coalesce(plain_post, _parse_object(payload, _coerce_post))
