"""Find, report and replace text spans using DataFrame functions.

Offsets are zero-based and ends are exclusive. Spans carry both byte and code point offsets, because
the cost of slicing by bytes does not depend on the position in the text. All expressions here run
in O(n log n) time, regardless of how many spans a text contains.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.expressions import let, or_empty, running


def sanitize_text(text: Column | str) -> Column:
    """Replace null with empty text and invalid UTF-8 with U+FFFD. Offsets refer to the result."""
    return F.make_valid_utf8(or_empty(text))


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches as ``value, start, end, byte_start, byte_end``.

    The pattern must not match the empty string. ``prefilter`` is a cheap condition that must hold
    for every text with a match; texts that fail it are not searched.
    """

    def compute_offsets(values: Column, gaps: Column) -> Column:
        def measure_segment(value: Column, index: Column) -> Column:
            segment = F.concat(gaps[index], value)
            return F.array(F.length(segment), F.octet_length(segment))

        def to_span(value: Column, end: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (end[0] - F.length(value)).alias("start"),
                end[0].alias("end"),
                (end[1] - F.octet_length(value)).alias("byte_start"),
                end[1].alias("byte_end"),
            )

        ends = running(
            F.transform(values, measure_segment),
            lambda a, b: F.array(a[0] + b[0], a[1] + b[1]),
        )
        return F.zip_with(values, ends, to_span)

    def build_spans(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: compute_offsets(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches if prefilter is None else F.when(prefilter, matches), build_spans
    )


def between(text_bytes: Column, byte_start: Column, byte_end: Column) -> Column:
    """Return a byte range as a string. Out-of-bounds offsets are clamped to the text."""
    start = F.greatest(byte_start, F.lit(0))
    return F.substring(text_bytes, start + 1, byte_end - start).cast("string")


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``label(span)``.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's label.
    """

    def rewrite(state: Column) -> Column:
        text_bytes = state["raw"]
        max_ends = state["reach"]

        def build_segment(span: Column, index: Column) -> Column:
            gap = between(text_bytes, max_ends[index], span["byte_start"])
            return F.when(
                span["byte_start"] >= max_ends[index], F.concat(gap, label(span))
            )

        tail = between(text_bytes, F.element_at(max_ends, -1), F.length(text_bytes))
        return F.concat_ws("", F.transform(state["spans"], build_segment), tail)

    def apply_replacements(matches: Column) -> Column:
        max_ends = running(
            F.array_prepend(matches["byte_end"], 0), lambda a, b: F.greatest(a, b)
        )
        text_bytes = text.cast("binary")
        state = F.struct(
            matches.alias("spans"), max_ends.alias("reach"), text_bytes.alias("raw")
        )
        return F.when(F.size(matches) > 0, let(state, rewrite)).otherwise(text)

    return let(spans, apply_replacements)


def span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build ``n_<kind>`` and ``base_sha256`` for base kinds, and all ``spans`` as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        entries = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
