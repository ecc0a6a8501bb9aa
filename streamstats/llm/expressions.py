"""Column expressions over whole texts, shared by the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII controls from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: The type of what :func:`find_all` finds.
MATCHES = "array<struct<start:int,end:int,found:string>>"
SEPARATOR = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; a text without any (or a null) gives an empty array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATOR))


def word_count(text: Column) -> Column:
    """The number of words of a text as a long; null counts 0."""
    return F.size(words(text)).cast("long")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that equal rows share and different rows do not, null ids included."""
    return F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")))


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], empty: Column,
         block: int = 256) -> Column:
    """What ``step`` puts out for each item, in order, while it carries a value from item to item.

    ``step`` takes (carried, item) and gives (carried, output); ``empty`` is an empty array of
    outputs. Outputs are gathered in blocks, since adding to one long array copies it each time.
    """
    def one(state: Column, item: Column) -> Column:
        carried, output = step(state["carried"], item)
        return F.struct(carried.alias("carried"), F.concat(state["out"], F.array(output)).alias("out"))

    def many(values: Column) -> Column:
        def next_block(state: Column, at: Column) -> Column:
            begin = F.struct(state["carried"].alias("carried"), empty.alias("out"))
            return let(F.aggregate(F.slice(values, at, F.lit(block)), begin, one), lambda done: F.struct(
                done["carried"].alias("carried"), F.concat(state["out"], F.array(done["out"])).alias("out")))

        begin = F.struct(start.alias("carried"), F.array(empty).alias("out"))
        blocks = F.sequence(F.lit(1), F.size(values), F.lit(block))
        return F.when(F.size(values) == 0, empty).otherwise(
            F.flatten(F.aggregate(blocks, begin, next_block, lambda state: state["out"])))

    return let(items, many)


def find_all(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as a struct (start, end, found), leftmost first; offsets count code
    points, the end is exclusive.

    The text between matches and the matches themselves alternate, so their lengths add up
    to the positions.
    """
    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        items = F.slice(F.arrays_zip(found.alias("found"), gaps.alias("gap")), 1, F.size(found))

        def step(at: Column, item: Column) -> tuple[Column, Column]:
            start = at + item["gap"]
            end = start + F.length(item["found"])
            return end, F.struct(start.alias("start"), end.alias("end"), item["found"].alias("found"))

        none = F.array().cast(MATCHES)
        return F.when(F.size(found) == 0, none).otherwise(scan(items, F.lit(0), step, none))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
