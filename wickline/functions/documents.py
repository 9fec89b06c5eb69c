"""Parse JSON bodies with fixed schemas, returning NULL instead of failing on malformed input.

Schemas declare arrays as ``array<string>``. Their elements are parsed individually afterwards,
so a malformed element does not invalidate the whole document.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Randomized so that it cannot collide with a field name in the input.
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"
# Matches the opening quote of a string array element that starts like a JSON object or array.
_QUOTED_JSON_PATTERN = (
    r'([\[,]\s*+")(?=(?: |\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:[{\[]|\\u00[57][bB]))'
)


def parse_object(body: Column, fields: str) -> Column:
    """Parse the body into a struct of ``fields`` (DDL); NULL unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array followed by a sentinel, and is valid only if the sentinel is the next element.
    """
    parsed = F.from_json(*_wrap_with_sentinel(body, fields), STRICT_JSON_OPTIONS)[
        _SENTINEL
    ]
    # Binding the result to a lambda argument parses the body once, however often it is referenced.
    return F.transform(F.array(parsed), _unwrap_sentinel)[0]


def parse_object_strict(body: Column, fields: str) -> Column:
    """Like ``parse_object``, but also return NULL if any value does not match its field's type."""
    (wrapped, schema), corrupt_col = (
        _wrap_with_sentinel(body, fields),
        f"{_SENTINEL}_misfit",
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": corrupt_col}
    parsed = F.from_json(wrapped, f"{schema}, {corrupt_col} string", options)
    return F.transform(
        F.array(parsed),
        lambda record: F.when(
            record[corrupt_col].isNull(), _unwrap_sentinel(record[_SENTINEL])
        ),
    )[0]


def parse_element(element: Column | str, fields: str) -> Column:
    """Parse an array element from ``parse_object`` into a struct; non-objects give NULL fields."""
    return F.from_json(element, fields, STRICT_JSON_OPTIONS)


def _wrap_with_sentinel(body: Column, fields: str) -> tuple[Column, str]:
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{_SENTINEL}":true}}]}}'
    wrapped = F.concat(F.lit(prefix), _mark_quoted_json(body), F.lit(suffix))
    return wrapped, f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>"


def _unwrap_sentinel(elements: Column) -> Column:
    return F.when(F.get(elements, 1)[_SENTINEL], elements[0].dropFields(_SENTINEL))


def _mark_quoted_json(body: Column) -> Column:
    """Prefix string-encoded JSON elements with ``?`` so that they are not parsed as objects.

    Encoding an object as a string requires escaped quotes, so bodies with no backslash are skipped.
    """
    marked = F.regexp_replace(body, _QUOTED_JSON_PATTERN, "$1?")
    return F.when(body.contains("\\"), marked).otherwise(body)
