"""Array expressions that run in near-linear time even when a long text has many matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    element_at,
    floor,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 32

_PAGE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_level = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs. The pattern must not produce empty matches.

    Each struct has `kind`, `start` and `end` in code points, the matched `value`, and the context `before` and `after`
    it, stopping at adjacent matches. Spark reports no offsets, so they are cumulative sums of match and gap lengths.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        ),
    )


def prefix_max_ends(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span (0 for the first), followed by the overall maximum."""
    return prefix_scan(concat(F.array(lit(0)), spans["end"]), greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`. Spans must be sorted by start.

    Overlapping spans are merged and use the replacement of the first.
    """

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        first_page, last_page = (
            floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return page_text.substr(start - first_page * _PAGE_CHARS + 1, end - start)

    def rebuild_text(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(
                    slice_pages(pages, max_ends[i], span["start"]), replacement(span)
                ),
            )

        suffix = slice_pages(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    # Indexing UTF-8 by code point takes a linear scan, so split the text into fixed-size pages first.
    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return let(
        text_pages,
        lambda pages: let(
            prefix_max_ends(spans), lambda max_ends: rebuild_text(pages, max_ends)
        ),
    )
