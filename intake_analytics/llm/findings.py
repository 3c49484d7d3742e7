"""Column expressions that locate, deduplicate and redact findings in a text, all within the row.

A finding has a ``kind``, a ``start`` and an exclusive ``end`` as zero-based code point offsets, and
a ``by_rule`` flag indicating whether a rule or a model detected it.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
CONTEXT_CHARS = 32

# The first control character delimits matches. The second replaces any already in the text.
_FENCE, _STAND_IN = "\x01", "\x02"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending to an array copies it, which would make this quadratic. Instead the running value is
    computed at the start of each block of sqrt(n) elements, and each element resumes from there.
    """

    def fold(items: Column, offset: Column, count: Column, initial: Column) -> Column:
        return aggregate(
            F.slice(items, offset + 1, count), initial, lambda acc, x: combine(acc, x)
        )

    def scan(items: Column) -> Column:
        zero = lit(0)
        block_size = sqrt(size(items)).cast("int") + 1

        def fold_prefix(i: Column, block_prefixes: Column) -> Column:
            block_prefix = block_prefixes[(i / block_size).cast("int")]
            return fold(items, i - i % block_size, i % block_size, block_prefix)

        block_starts = sequence(zero, size(items), block_size)
        return bind_once(
            transform(block_starts, lambda count: fold(items, zero, count, zero)),
            lambda block_prefixes: transform(
                items, lambda _, i: fold_prefix(i, block_prefixes)
            ),
        )

    return bind_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    The pattern must not match control characters. Each match has a ``start``, ``end`` and
    ``value``, plus the context ``before`` and ``after`` it, which stops at the neighbouring match.
    """
    sanitized = replace(text, lit(_FENCE), lit(_STAND_IN))
    gaps_and_matches = split(
        regexp_replace(sanitized, pattern, f"{_FENCE}$0{_FENCE}"), _FENCE
    )

    def locate_matches(parts: Column) -> Column:
        def build_match(i: Column, starts: Column) -> Column:
            return struct(
                starts[i].alias("start"),
                starts[i + 1].alias("end"),
                parts[i].alias("value"),
                F.right(parts[i - 1], lit(CONTEXT_CHARS)).alias("before"),
                F.left(parts[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        match_indices = F.filter(
            sequence(lit(0), size(parts) - 1), lambda i: i % 2 == 1
        )
        return bind_once(
            exclusive_scan(transform(parts, length), operator.add),
            lambda starts: transform(match_indices, lambda i: build_match(i, starts)),
        )

    return bind_once(gaps_and_matches, locate_matches)


def make_finding(kind: Column, match: Column, by_rule: bool) -> Column:
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(by_rule).alias("by_rule"),
    )


def drop_redundant_findings(findings: Column) -> Column:
    """Stable-sort findings by start and drop model findings contained in an earlier finding."""
    by_start = array_sort(findings, lambda left, right: left["start"] - right["start"])
    return bind_once(
        by_start,
        lambda sorted_findings: bind_once(
            _max_previous_end(sorted_findings),
            lambda prev_ends: F.filter(
                sorted_findings, lambda f, i: f["by_rule"] | (f["end"] > prev_ends[i])
            ),
        ),
    )


def redact(text: Column, findings: Column, mask: Callable[[Column], Column]) -> Column:
    """Replace each group of overlapping findings in ``text`` with a single ``mask(kind)``.

    ``findings`` must be sorted by start.
    """

    def apply_masks(spans: Column, chars: Column, prev_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_text(prev_ends[i], span["start"])
            return when(span["start"] >= prev_ends[i], concat(gap, mask(span["kind"])))

        suffix = slice_text(array_max(spans["end"]), size(chars))
        return concat_ws("", transform(spans, build_segment), suffix)

    def redact_if_needed(spans: Column) -> Column:
        redacted_text = bind_once(
            split(text, ""),
            lambda chars: bind_once(
                _max_previous_end(spans), lambda ends: apply_masks(spans, chars, ends)
            ),
        )
        return when(size(spans) > 0, redacted_text).otherwise(text)

    return bind_once(findings, redact_if_needed)


def _max_previous_end(sorted_findings: Column) -> Column:
    return exclusive_scan(sorted_findings["end"], greatest)
