"""Column expressions for text spans: structs with a ``start`` and an exclusive ``end``.

Offsets are zero-based and measured in code points. All operations are row-local, need no shuffle or
Python UDF, and scale almost linearly with the number of spans in a text.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    inline,
    left,
    lit,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

_MARK, _MARK_STAND_IN = "\x01", "\x02"
_SCAN_BLOCK = 128
_CONTEXT_CHARACTERS = 32


class Pattern(NamedTuple):
    """A span kind and its regular expression, which must not match the empty string.

    ``trigger`` is a cheaper prefilter regex that must match every text that ``regex`` matches.
    """

    kind: str
    regex: str
    trigger: str


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Spark copies an array on every append, so the scan is split into blocks to limit copying.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: concat(acc, F.array(combine(element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(array: Column) -> Column:
        offsets = sequence(lit(0), size(array), lit(_SCAN_BLOCK))
        return transform(
            offsets, lambda offset: F.slice(array, offset + 1, _SCAN_BLOCK)
        )

    def scan_all_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda acc, x: combine(acc, x))
        )
        return flatten(zip_with(blocks, scan_block(totals, lit(0)), scan_block))

    return let(let(values, split_into_blocks), scan_all_blocks)


def find_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return each pattern's leftmost non-overlapping matches, in pattern order.

    A match has ``kind, start, end``, its ``value``, its ``pattern`` index, and ``before`` and
    ``after`` context, truncated at adjacent matches of the same pattern. Null text has no matches.
    """
    kinds = F.array(*(lit(pattern.kind) for pattern in patterns))

    def delimit_matches(raw_text: Column, pattern: Pattern) -> Column:
        sanitized = replace(raw_text, lit(_MARK), lit(_MARK_STAND_IN))
        delimited = regexp_replace(sanitized, pattern.regex, f"{_MARK}$0{_MARK}")
        return when(raw_text.rlike(pattern.trigger), delimited)

    def build_match_structs(
        segments: Column, offsets: Column, pattern_index: Column
    ) -> Column:
        # Splitting on the delimiter leaves the matches at odd indices.
        return transform(
            sequence(lit(1), size(segments) - 2, lit(2)),
            lambda i: struct(
                kinds[pattern_index].alias("kind"),
                offsets[i].alias("start"),
                offsets[i + 1].alias("end"),
                segments[i].alias("value"),
                pattern_index.alias("pattern"),
                right(segments[i - 1], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(segments[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def extract_matches(segments: Column, pattern_index: Column) -> Column:
        offsets = exclusive_scan(
            transform(segments, lambda segment: F.length(segment)), operator.add
        )
        matches = let(
            offsets,
            lambda bound_offsets: build_match_structs(
                segments, bound_offsets, pattern_index
            ),
        )
        return when(size(segments) > 1, matches).otherwise(F.array())

    segments_by_pattern = let(
        text,
        lambda raw_text: F.array(
            *(split(delimit_matches(raw_text, p), _MARK) for p in patterns)
        ),
    )
    return flatten(transform(segments_by_pattern, extract_matches))


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans by the values that ``key`` returns."""

    def add_sort_key(span: Column) -> Column:
        key_fields = [field.alias(f"key_{i}") for i, field in enumerate(key(span))]
        return struct(*key_fields, span.alias("span"))

    return transform(
        sort_array(transform(spans, add_sort_key)), lambda entry: entry["span"]
    )


def drop_nested_spans(spans: Column, keep: Callable[[Column], Column]) -> Column:
    """Drop spans contained in another span, unless they satisfy the ``keep`` predicate."""

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: keep(span) | (span["end"] > max_ends[i])
        )

    return let(
        sort_spans(spans, lambda span: [span["start"], -span["end"], ~keep(span)]),
        lambda sorted_spans: let(
            _max_preceding_end(sorted_spans),
            lambda max_ends: drop_contained(sorted_spans, max_ends),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans in text order, keeping the other fields of each group's first span."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda span, i: span["start"] >= max_ends[i]
        )
        group_ends = F.filter(
            max_ends, lambda end, i: (i > 0) & (sorted_spans[i]["start"] >= end)
        )
        last_end = array_max(transform(sorted_spans, lambda span: span["end"]))
        return zip_with(
            first_spans,
            group_ends,
            lambda s, end: s.withField("end", coalesce(end, last_end)),
        )

    return let(
        sort_spans(spans, lambda span: [span["start"], -span["end"]]),
        lambda sorted_spans: let(
            _max_preceding_end(sorted_spans),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Merge overlapping spans and replace each in ``text``. Text without spans is unchanged."""

    def slice_text(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # UTF-32 uses four bytes per code point, so the cost of a slice is independent of its offset.
        segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def rebuild_text(merged: Column, utf32_bytes: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(merged, i - 1)["end"], lit(0))
            return concat(
                slice_text(utf32_bytes, start, span["start"]), replacement(span)
            )

        tail = slice_text(utf32_bytes, element_at(merged, -1)["end"], F.length(text))
        return concat(array_join(transform(merged, build_segment), ""), tail)

    def apply_replacements(bound_spans: Column) -> Column:
        new_text = let(
            merge_spans(bound_spans),
            lambda merged: let(
                encode(text, "UTF-32"),
                lambda utf32_bytes: rebuild_text(merged, utf32_bytes),
            ),
        )
        return when(size(bound_spans) > 0, new_text).otherwise(text)

    return let(spans, apply_replacements)


def placeholder(span: Column) -> Column:
    """Return the redaction placeholder for a span, such as ``[EMAIL]``."""
    return concat(lit("["), upper(span["kind"]), lit("]"))


def with_text(row: Column, text: Column, columns: Sequence[str]) -> Column:
    """Expand ``row`` into columns with its text replaced, recomputing ``n_chars`` if needed."""

    def update_row(new_text: Column) -> Column:
        if "n_chars" not in columns:
            return row.withField("text", new_text)
        length = when(new_text != row["text"], F.length(new_text)).otherwise(
            row["n_chars"]
        )
        return row.withField("text", new_text).withField("n_chars", length)

    return inline(transform(F.array(text), update_row))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def _max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return exclusive_scan(transform(spans, lambda span: span["end"]), greatest)
