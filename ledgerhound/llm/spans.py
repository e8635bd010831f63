"""Column expressions for finding, extracting and replacing text spans.

A span is a struct whose first fields are ``start`` (inclusive) and ``end`` (exclusive), both
zero-based code point offsets. No expression here is quadratic in text length or span count.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    element_at,
    greatest,
    lit,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerhound.llm.expressions import bind, find_all, prefix_scan

_PAGE_CHARS = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start``, ``end`` and ``value``."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            matches,
            bind(segment_lengths, lambda lengths: prefix_scan(lengths, operator.add)),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(find_all(text, pattern), to_spans)


def paginate(text: Column) -> Column:
    """Split a text into fixed-size pages so UTF-8 substrings need not scan from the start."""
    return find_all(text, f"(?s).{{1,{_PAGE_CHARS}}}+")


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a paginated text. ``start`` must be non-negative."""
    length = greatest(end - start, lit(0))
    first_page = (start / _PAGE_CHARS).cast("int")
    page_count = (length / _PAGE_CHARS).cast("int") + 2
    return substr(
        array_join(F.slice(pages, first_page + 1, page_count), ""),
        start % _PAGE_CHARS + 1,
        length,
    )


def running_max_end(spans: Column) -> Column:
    """Return the running maximum ``end`` before each span, followed by the overall maximum.

    Spans must be sorted by start.
    """
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. Spans covered by earlier ones are skipped."""

    def apply_replacements(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = paged_substring(pages, max_ends[i], span["start"])
            return when(
                span["end"] > max_ends[i], concat(preceding_text, replacement(span))
            )

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    replaced_text = bind(
        paginate(text),
        lambda pages: bind(
            running_max_end(spans), lambda max_ends: apply_replacements(pages, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
