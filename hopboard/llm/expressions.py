"""Column expressions for per-row array and text operations. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

# substring scans from the start of the string, so text is split into blocks to keep repeated edits cheap.
BLOCK_CHARACTERS = 1024


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 content hash of the ``text`` column, treating null as an empty string."""
    return unhex(sha2(text_or_empty(), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array's inclusive prefix scan under an associative ``combine``, in log(n) passes of doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(bound_values) + 1))),
            bound_values,
            scan_step,
        )

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of ``text`` covered by ``spans`` with ``replacement``.

    Spans are structs of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive). They may
    overlap and need not be sorted. If there are no spans, the text is returned unchanged.
    """

    def rebuild_text(blocks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / BLOCK_CHARACTERS).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substring(block_text, start % BLOCK_CHARACTERS + 1, end - start)

        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                concat(slice_text(prev_end, span["start"]), lit(replacement)),
            )

        return concat(
            array_join(transform(sorted_spans, render_span), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}+"), 0)
        return let(
            blocks,
            lambda bound_blocks: let(
                max_ends,
                lambda bound_ends: rebuild_text(bound_blocks, sorted_spans, bound_ends),
            ),
        )

    bounds = transform(
        spans,
        lambda span: struct(
            *(span[field].cast("int").alias(field) for field in ("start", "end"))
        ),
    )
    return when(
        size(spans) > 0, let(sort_array(bounds), replace_sorted_spans)
    ).otherwise(text)
