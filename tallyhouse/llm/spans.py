"""Find and replace text spans using built-in Spark functions, in near-linear time.

A span is a struct of ``start`` and ``end`` code point offsets (end exclusive), its ``kind`` and the
matched ``value``. Span arrays are sorted by start, then by the order their kinds were given in.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
# UTF-32 uses four bytes per code point. Its decoder strips a leading byte order mark, so an extra
# one is prepended to every slice.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanPattern:
    """Defines a span kind: the leftmost non-overlapping matches of ``regex`` that pass ``check``.

    ``needs`` is a substring that every match contains, used as a prefilter to skip most texts.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column] = F.isnotnull
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the matching spans in a non-null text.

        Spark has no function that returns all match offsets, so they are computed as a cumulative
        sum of the lengths of the matches and the gaps between them.
        """

        def build_spans(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.regex), 1, F.size(matches))
            segment_lengths = F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
            spans = F.zip_with(
                prefix_scan(segment_lengths, lambda a, b: a + b), matches, self._span
            )
            valid_spans = F.filter(spans, lambda span: self.check(span["value"]))
            return F.when(
                F.exists(matches, lambda value: self.check(value)), valid_spans
            )

        matched_spans = let(
            F.regexp_extract_all(text, F.lit(self.regex), 0), build_spans
        )
        return F.coalesce(
            F.when(text.contains(self.needs), matched_spans), empty_spans()
        )

    def _span(self, end: Column, value: Column) -> Column:
        start = end - F.length(value)
        kind = F.lit(self.kind).alias("kind")
        return F.struct(
            start.alias("start"), end.alias("end"), kind, value.alias("value")
        )


def empty_spans() -> Column:
    """Return an empty span array."""
    return F.array().cast(_SPANS_SCHEMA)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(bound: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int"))
        return F.aggregate(exponents, bound, scan_step)

    return let(values, scan)


def concat_and_sort_spans(*span_arrays: Column) -> Column:
    """Concatenate span arrays and sort by start offset, preserving input order for ties."""
    return F.array_sort(F.concat(*span_arrays), lambda a, b: a["start"] - b["start"])


def find_pattern_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Match each pattern independently and return the combined spans."""
    return concat_and_sort_spans(*[pattern.find(text) for pattern in patterns])


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text. ``spans`` should be a plain column reference.

    ``replacement`` receives a span and the number of its characters not covered by earlier spans.
    Spans fully covered by earlier ones are skipped.
    """

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(
            encoded, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
        )
        return F.decode(F.concat(F.lit(_WIDE_MARK), byte_slice), _WIDE)

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = F.greatest(span["start"], max_ends[i])
            prefix = decode_slice(encoded, max_ends[i], start)
            length = span["end"] - start
            return F.when(length > 0, F.concat(prefix, replacement(span, length)))

        suffix = decode_slice(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    replaced = let(
        F.encode(text, _WIDE),
        lambda encoded: let(max_ends, lambda ends: rebuild_text(encoded, ends)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def placeholder(span: Column) -> Column:
    """Return the span's kind in upper case, enclosed in square brackets."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
