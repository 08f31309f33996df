"""Extract regex matches and their offsets using only built-in Spark functions.

Spark returns the matched text but not its position. Splitting on the same pattern gives the gaps
between matches, and prefix sums of the gap and match lengths give the offsets. A text is not
rescanned for each match, so many matches in one long text cost no more than in many short ones.

Patterns run in Java's regex engine. They must not match the empty string, and should use possessive
quantifiers on groups, since a greedy group takes a stack frame for each repetition.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets are packed into one integer for summing: code points in the upper half, bytes in the lower.
_HALF_BITS = 32


@dataclass(frozen=True)
class Match:
    """Column expressions for one match. Offsets are zero-based code points with exclusive ends.

    ``before`` and ``after`` are the text between this match and adjacent matches of its pattern.
    """

    value: Column
    start: Column
    end: Column
    byte_start: Column
    byte_end: Column
    before: Column
    after: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def map_matches(
    text: Column, pattern: str, map_fn: Callable[[Match], Column]
) -> Column:
    """Apply ``map_fn`` to each leftmost, non-overlapping match and drop null results."""

    def pack_lengths(part: Column) -> Column:
        return F.shiftleft(F.length(part).cast("bigint"), _HALF_BITS) + F.octet_length(
            part
        )

    def map_with_offsets(values: Column, gaps: Column) -> Column:
        def map_match(offset: Column, i: Column) -> Column:
            value = values[i]
            end = F.shiftright(offset, _HALF_BITS)
            byte_end = offset % (1 << _HALF_BITS)
            start = end - F.length(value)
            byte_start = byte_end - F.octet_length(value)
            return map_fn(
                Match(value, start, end, byte_start, byte_end, gaps[i], gaps[i + 1])
            )

        deltas = F.transform(
            values, lambda value, i: pack_lengths(gaps[i]) + pack_lengths(value)
        )
        return F.filter(
            F.transform(prefix_scan(deltas, operator.add), map_match), F.isnotnull
        )

    def bind_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: map_with_offsets(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), bind_gaps)


def prefilter_text(text: Column, trigger: str) -> Column:
    """Return the text if it matches ``trigger``, else an empty string to skip costlier searches."""
    return F.when(text.rlike(trigger), text).otherwise("")


def sorted_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Sort an array by the keys that ``key_fn`` returns for each element."""

    def add_sort_keys(span: Column) -> Column:
        key_fields = (
            key.alias(f"key_{index}") for index, key in enumerate(key_fn(span))
        )
        return F.struct(*key_fields, span.alias("span"))

    return F.transform(
        F.sort_array(F.transform(spans, add_sort_keys)), lambda entry: entry["span"]
    )


def drop_nested_spans(spans: Column, always_keep: Callable[[Column], Column]) -> Column:
    """Drop spans fully contained in another span, unless they satisfy ``always_keep``."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: always_keep(span)
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_spans)

    return let(
        sorted_by(
            spans, lambda span: [span["start"], -span["end"], ~always_keep(span)]
        ),
        drop_contained,
    )


def replace_spans(
    text: Column, spans: Column, label_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with its label. Overlapping spans are merged and use the first label."""

    def rebuild_text(raw: Column, ordered: Column, max_ends: Column) -> Column:
        def get_gap_before(i: Column, byte_stop: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substring(
                raw, (prev_end + 1).cast("int"), (byte_stop - prev_end).cast("int")
            )
            return F.when(byte_stop >= prev_end, gap.cast("string"))

        parts = F.transform(
            ordered,
            lambda span, i: F.concat(
                get_gap_before(i, span["byte_start"]), label_fn(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""), get_gap_before(F.size(ordered), F.length(raw))
        )

    def bind_max_ends(raw: Column, ordered: Column) -> Column:
        max_ends = prefix_scan(ordered["byte_end"], F.greatest)
        return let(max_ends, lambda bound: rebuild_text(raw, ordered, bound))

    sorted_spans = sorted_by(spans, lambda span: [span["start"], -span["end"]])
    return let(
        text.cast("binary"),
        lambda raw: let(sorted_spans, lambda bound: bind_max_ends(raw, bound)),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")
