"""Column helpers for whole texts: named intermediate values, words, and match positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and U+0009 to U+000D, the characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; an empty array for null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def running_sums(values: Column, block: int = 256) -> Column:
    """The sum up to and including each element of an integer array.

    Appending copies an array, so only arrays of a block's length grow; later blocks are shifted by the totals before them.
    """
    def grow(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda acc, x: F.array_append(acc, F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x))

    def shift(parts: Column) -> Column:
        totals = grow(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        return let(totals, lambda t: F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda x: x + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
    long = let(F.transform(blocks, lambda i: grow(F.slice(values, i * block + 1, F.lit(block)))), shift)
    return F.when(F.size(values) <= block, grow(values)).otherwise(long)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of start, end (code points, end exclusive) and value.

    The text between matches gives their positions, so ``pattern`` must not match the empty string.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        ends = let(F.zip_with(gaps, values, lambda gap, v: F.length(gap) + F.length(v)), lambda sizes: running_sums(sizes))
        return F.zip_with(values, ends, lambda v, e: F.struct((e - F.length(v)).alias("start"), e.alias("end"), v.alias("value")))

    return let(found, lambda values: F.when(F.size(values) > 0, place(values)).otherwise(empty))
