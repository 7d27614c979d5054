"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space is the ASCII kind, and a word is what stands between it.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


#: Values whose running result is worked out at once; longer arrays take one such run per block.
BLOCK_VALUES = 500
#: Characters that a part of a text holds at most.
PART_CHARACTERS = 1000


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each whole number with all before it, in time that hardly grows with their number.

    ``combine`` is associative and leaves a number as it is next to 0.
    """
    def last(done: Column) -> Column:
        return F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))

    def add(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(combine(last(done), value)))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: add(done, last(block)))
        return let(before, lambda b: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda v: combine(F.get(b, i), v)))))

    def in_blocks(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(all_)), F.lit(BLOCK_VALUES))
        return F.transform(starts, lambda at: F.aggregate(F.slice(all_, at, F.lit(BLOCK_VALUES)), F.array().cast("array<int>"), add))

    return let(values, lambda v: let(in_blocks(v), joined))


def parts(text: Column) -> Column:
    """``text`` in parts of equal length, for many calls of ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARACTERS}}}"), F.lit(0))


def cut(text_parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end``, found without going through the text before them."""
    first = F.floor(start / PART_CHARACTERS).cast("int")
    held = F.slice(text_parts, first + 1, F.floor(end / PART_CHARACTERS).cast("int") - first + 1)
    return F.substr(F.array_join(held, ""), start - first * PART_CHARACTERS + 1, end - start)
