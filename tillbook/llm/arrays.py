"""Array and string expressions that scale near-linearly with document length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

BLOCK_CHARS = 512


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of at every reference in a lambda."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(elements: Column) -> Column:
        exponents = sequence(lit(0), log2(size(elements) + 1).cast("int"))
        strides = transform(
            exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )
        return aggregate(strides, elements, scan_step)

    return bind_once(values, scan)


def sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search a sorted array for `value`, avoiding the linear scan of `array_contains`."""

    def binary_search(target: Column) -> Column:
        def advance(low: Column, exponent: Column) -> Column:
            probe = low + F.pow(lit(2), exponent).cast("int")
            return when(get(sorted_array, probe - 1) < target, probe).otherwise(low)

        exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0))
        return get(sorted_array, aggregate(exponents, lit(0), advance)).eqNullSafe(
            target
        )

    return bind_once(value, binary_search)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (`start`, `end`, `value`) structs.

    Offsets are 0-based and measured in code points.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = split(when(size(matches) > 0, text).otherwise(""), pattern)
        offset_deltas = zip_with(
            matches,
            F.slice(gaps, 1, size(matches)),
            lambda a, b: F.length(a) + F.length(b),
        )
        return zip_with(
            matches,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks for `substring_from_blocks`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`); a plain `substr` would scan the text from the start."""
    offset = start % BLOCK_CHARS
    length = greatest(end - start, lit(0))
    first_block, extra_blocks = (
        floor(n / BLOCK_CHARS).cast("int") for n in (start, offset + length)
    )
    return substr(
        array_join(F.slice(blocks, first_block + 1, extra_blocks + 1), ""),
        offset + 1,
        length,
    )
