"""Column expressions for regex matches and their offsets, in near-linear time per text."""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    element_at,
    format_string,
    get,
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
    upper,
    when,
)

CONTEXT_CHARS = 32


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark otherwise re-evaluates it per reference."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative integer array by doubling strides."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, i: Column) -> Column:
            return when(i >= stride, combine(value, get(acc, i - stride))).otherwise(
                value
            )

        return transform(acc, combine_at)

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), initial, scan_step
        )

    return eval_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match is a struct of ``start`` and ``end`` (0-based code point offsets, end exclusive),
    ``value``, and ``before`` and ``after`` context, up to ``CONTEXT_CHARS`` or the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(end_deltas, add), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = eval_once(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return eval_once(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func(spans, ends)`` on sorted spans. ``ends[n]`` is the max end of the first ``n``."""

    def running_max_end(sorted_spans: Column) -> Column:
        return prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)

    return eval_once(
        spans,
        lambda bound: eval_once(running_max_end(bound), lambda ends: func(bound, ends)),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans (sorted by start) with a tag such as ``[EMAIL]``."""

    def redact(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            start = span["start"]
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                start >= max_ends[i], concat(slice_text(max_ends[i], start), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_tag), ""), suffix
        )

    redacted = eval_once(
        split(text, ""),
        lambda chars: with_running_max_end(spans, partial(redact, chars)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
