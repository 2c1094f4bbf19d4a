"""String and array column expressions that use only built-in Spark functions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    decode,
    encode,
    get,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Enough doubling steps for the longest array that a row can hold.
_POWERS_OF_TWO = [2**power for power in range(30)]


def text_or_empty(column: Column | str = "text") -> Column:
    """Coalesce null to an empty string and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of the text.

    Rows are the same document only if both fields match; a shared id alone is not enough.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<lacks_id:boolean,doc_id:bigint,text_hash:bigint>")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an int array by recursive doubling, since appending would copy the array each time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        updated = transform(
            sums, lambda value, i: value + coalesce(get(sums, i - step), lit(0))
        )
        return when(step < size(sums), updated).otherwise(sums)

    return aggregate(lit(_POWERS_OF_TWO), values, add_shifted)


def count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements of an ascending array that are less than ``bound``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < bound, count + step
        ).otherwise(count)

    return aggregate(lit(_POWERS_OF_TWO[::-1]), lit(0), advance)


def find_all(text: Column, pattern: str, context: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of a regex. The pattern must not match the empty string.

    Each match is a struct of ``start`` and ``end`` in code points, the matched ``value``, and up to
    ``context`` code points ``before`` and ``after`` it, truncated at the neighbouring matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def to_struct(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_sums(segment_lengths), to_struct)

    def locate_matches(values: Column) -> Column:
        return bind_once(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def matches_to_spans(
    matches: Column, kind: str, predicate: Callable[[Column], Column]
) -> Column:
    """Keep the matches whose value satisfies ``predicate`` and tag each with ``kind``."""
    accepted = F.filter(matches, lambda match: predicate(match["value"]))
    return transform(accepted, lambda match: match.withField("kind", lit(kind)))


def exclude_overlapping(spans: Column, excluded: Column) -> Column:
    """Drop the spans that overlap any span in ``excluded``.

    A span has no overlap if the number of excluded spans starting before its end equals the number
    ending at or before its start.
    """

    def filter_spans(starts: Column, ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span: count_below(starts, span["end"])
            == count_below(ends, span["start"] + 1),
        )

    return bind_once(
        sort_array(excluded["start"]),
        lambda starts: bind_once(
            sort_array(excluded["end"]), partial(filter_spans, starts)
        ),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            array_position(lit(list(kinds)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring from ``start`` to ``end`` for each span.

    Slicing fixed-width UTF-32 avoids scanning from the start of the text for each span. One extra leading
    character is included and then dropped, so the decoder never mistakes a leading U+FEFF for a byte order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"] + 1)
        )
        return substr(decode(span_bytes, "UTF-32"), lit(2))

    padded = encode(concat(lit(" "), text), "UTF-32")
    return bind_once(
        padded, lambda utf32: transform(spans, lambda span: extract_span(utf32, span))
    )
