"""Find and replace text spans using only built-in column expressions.

A span is a struct of ``start`` (inclusive) and ``end`` (exclusive) code point offsets. Each expression
runs in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CHAR = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with ``combine``, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for the leftmost non-overlapping matches. ``pattern`` must not match empty strings."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            running(offset_deltas, lambda acc, x: acc + x),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_slices(
    text: Column, body: Callable[[Callable[[Column, Column | None], Column]], Column]
) -> Column:
    """Call ``body`` with a function that returns ``text[start:end]`` without scanning up to ``start``."""

    def bind(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column | None) -> Column:
            n_bytes = (
                F.length(encoded) if end is None else (end - start) * _BYTES_PER_CHAR
            )
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    F.substring(encoded, start * _BYTES_PER_CHAR + 1, n_bytes),
                ),
                _FIXED_WIDTH_ENCODING,
            )

        return body(slice_text)

    return let(F.encode(text, _FIXED_WIDTH_ENCODING), bind)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, size)``. ``spans`` must be sorted by start.

    If spans overlap, the later one replaces only the ``size`` characters not covered by earlier spans.
    """

    def rebuild_text(
        slice_text: Callable[[Column, Column | None], Column], max_ends: Column
    ) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            start = F.greatest(span["start"], max_ends[i])
            replacement_text = F.when(
                span["end"] > start, replacement(span, span["end"] - start)
            )
            return F.concat_ws("", slice_text(max_ends[i], start), replacement_text)

        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""),
            slice_text(F.element_at(max_ends, -1), None),
        )

    running_max_ends = running(F.array_prepend(spans["end"], 0), F.greatest)
    replaced = with_slices(
        text,
        lambda slice_text: let(
            running_max_ends, lambda max_ends: rebuild_text(slice_text, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
