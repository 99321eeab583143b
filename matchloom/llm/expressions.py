"""Column expressions for text and arrays that run in near-linear time on very long rows."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text(col_name: str) -> Column:
    """Read a text column the way all operators expect: nulls become empty, and invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often the body or a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open code point range [start, end)."""
    return F.struct(start.alias("start"), end.alias("end"))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix sum (or prefix maximum, with `F.greatest`) of an array of non-negative integers.

    Appending to an array copies it, so the array is scanned in blocks of about the square root of its length.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        totals = F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.slice(totals, 1, F.size(block))

    def split_into_blocks(array: Column) -> Column:
        block_size = (F.sqrt(F.size(array)) + 1).cast("int")
        return F.transform(
            F.sequence(F.lit(0), F.size(array), block_size),
            lambda i: F.slice(array, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        block_prefixes = let(block_totals, lambda totals: scan_block(totals, F.lit(0)))
        return F.flatten(F.zip_with(blocks, block_prefixes, scan_block))

    return let(let(values, split_into_blocks), scan_blocks)


def slices(text: Column, spans: Column) -> Column:
    """Return the substring for each span.

    Locating a UTF-8 substring requires scanning from the start of the text, so slicing uses a fixed-width encoding.
    """
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def extract_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32, bounds["start"] * 4 + 1, (bounds["end"] - bounds["start"]) * 4
        )
        return F.decode(F.concat(byte_order_mark, span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )
