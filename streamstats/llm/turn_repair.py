"""Conversations brought back to the order of roles that training needs, by the cheapest edits.

A repaired conversation is empty, or holds pairs of a user and an assistant turn, after at
most one system turn. Every turn is kept, given another role, or deleted, and empty turns
can be inserted between them. The edits of a conversation are a shortest path through a
lattice: one node for each turn and each role that can stand before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: What stands before a turn: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
END = "$"
#: Turns of a conversation that are solved together.
BLOCK = 8
WORDLESS = r"^[\x20\x09-\x0D]*$"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"

Node = tuple[int, int]


@lru_cache(maxsize=None)  # a few dozen cases
def edits(turn: str, before: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, turns passed, what then stands before) of each edit at a turn, by letter.

    ``turn`` is the initial of its role, a capital if the turn is cut short, ``-`` if it
    must go, and ``$`` behind the last turn. Each letter leads to one place only, since a
    user turn is due unless one has just been.
    """
    due = ASSISTANT if before == USER else USER
    insert = ("I", INSERT, 0, due)
    if turn == END:
        return [("", 0, 1, before), insert] if before in (NOTHING, ASSISTANT) else [insert]
    found = [("D", DELETE, 1, before), insert]
    if turn == "-":
        return found
    extra = TRUNCATED if turn.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    if role == due or (role == SYSTEM and before == NOTHING):
        found.append(("K", extra, 1, role))
    if role != due:
        found.append(("R", REROLE + extra, 1, due))
    return found


class Prices:
    """Node prices of a block of turns, raised by auction until they are the least cost to the end.

    ``ahead`` has the final prices behind the block. No price is ever above an edit's cost
    plus the price it leads to. A path grows from its start over the edit that is cheapest
    by the prices; where its last node is priced lower than that, the price is raised and
    the path gives the node up. Once it reaches a final price, all prices on it are final.
    """

    def __init__(self, turns: str, ahead: tuple[int, ...]):
        self.turns = turns
        self.price = {(i, q): min(ahead) for i in range(len(turns)) for q in range(4)}
        self.price |= {(len(turns), q): p for q, p in enumerate(ahead)}
        self.final = {(len(turns), q) for q in range(4)}

    def arcs(self, node: Node) -> list[tuple[str, int, Node]]:
        at, before = node
        return [(letter, cost, (at + passed, then)) for letter, cost, passed, then in edits(self.turns[at], before)]

    def settle(self, start: Node) -> int:
        """The final price of ``start``."""
        path = [start]
        while path[-1] not in self.final:
            node = path[-1]
            least, following = min((cost + self.price[to], to) for _, cost, to in self.arcs(node))
            if self.price[node] < least:
                self.price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        self.final.update(path)
        return self.price[start]

    def trace(self, before: int) -> tuple[str, int]:
        """The first audit in ASCII order among the cheapest ones through the block, and what stands at its end."""
        node, letters = (0, before), []
        while node[0] < len(self.turns):
            price = self.settle(node)
            letter, node = next((a, to) for a, cost, to in self.arcs(node) if cost + self.settle(to) == price)
            letters.append(letter)
        return "".join(letters), node[1]


@lru_cache(maxsize=1 << 14)
def _entry_prices(turns: str, ahead: tuple[int, ...]) -> tuple[int, ...]:
    prices = Prices(turns, ahead)
    return tuple(prices.settle((0, q)) for q in range(4))


@lru_cache(maxsize=1 << 14)
def _traced(turns: str, ahead: tuple[int, ...], before: int) -> tuple[str, int]:
    return Prices(turns, ahead).trace(before)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing ``turns`` (one letter each, see :func:`edits`) and its audit: K(eep),
    R(erole), D(elete) and I(nsert) in order; of equally cheap ones the first in ASCII order.

    Long conversations are priced block by block from their end, so the work grows with
    their length, and only the prices between blocks are held.
    """
    if not turns:
        return 0, ""
    turns += END
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    base, ahead, behind = 0, (0, 0, 0, 0), []
    for block in reversed(blocks):
        behind.append(ahead)
        prices = _entry_prices(block, ahead)
        low = min(prices)  # prices count from the lowest, so that equal blocks are solved once
        base, ahead = base + low, tuple(p - low for p in prices)
    audit, before = [], NOTHING
    for block, after in zip(blocks, reversed(behind)):
        letters, before = _traced(block, after, before)
        audit.append(letters)
    return base + ahead[NOTHING], "".join(audit)


def _filled(turns: DataFrame) -> DataFrame:
    """The four columns of a turn, each conversation within one partition; null roles and texts are one space."""
    return turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (not ended by
    one of ``.!?``) count turns by their first fault, ``gaps`` the missing turn numbers,
    ``illegal`` the neighbours whose roles do not follow each other; ``cost`` and ``audit``
    are those of :func:`cheapest_edits`. Blank and duplicate turns must go.

    Turns are taken by number, nulls first, equal numbers by role and text. Null roles and
    texts count as one space; a null conv_id is a conversation of its own; further columns
    are ignored; an empty table gives no rows. A task streams over its conversations and
    holds one letter per turn.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("text").rlike(WORDLESS), "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(F.col("text").rlike(UNFINISHED), "truncated").otherwise(""))
    marked = _filled(turns).withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", F.col("turn").cast("string").alias("turn"), F.substring("role", 1, 1).alias("initial"), "fault")
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def planned(conv_id: str | None, rows: dict) -> tuple:
        cost, audit = cheapest_edits("".join(rows["letters"]))
        numbers = rows["numbers"]
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return (conv_id, gaps, rows["blank"], rows["duplicate"], rows["truncated"], rows["illegal"], cost, audit)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows = None, None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if rows is None or conv_id != current:
                    if rows is not None:
                        done.append(planned(current, rows))
                    current, last = conv_id, ""
                    rows = {"letters": [], "numbers": None, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                if turn is not None:
                    first, newest, distinct = rows["numbers"] or (int(turn), None, 0)
                    rows["numbers"] = (first, int(turn), distinct + (int(turn) != newest))
                if fault:
                    rows[fault] += 1
                rows["illegal"] += bool(rows["letters"]) and last + initial not in ("su", "ua", "au")
                last = initial
                letter = initial if initial in ("s", "u", "a") else "x"
                rows["letters"].append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield pd.DataFrame(done, columns=names)
        if rows is not None:
            yield pd.DataFrame([planned(current, rows)], columns=names)

    counts = ", ".join(f"{n} long" for n in names[1:-1])
    planned_rows = marked.mapInPandas(plan, f"conv_id string, {counts}, audit string")
    return planned_rows.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): ``turns`` after the edits that ``plans`` (see :func:`plan_repairs`) has for them.

    Turns are numbered anew from 0. Those of a conversation follow each other in one
    partition, in order, so that a reader can stream over them. A conversation of which
    nothing is left has no rows.
    """
    rows = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col("conv_id").cast("string").alias("conv_id"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    merged = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, at, number, before = None, "", 0, 0, NOTHING
        for batch in batches:
            out = []

            def put(role: str, text: str) -> None:
                nonlocal number, before
                before = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                out.append((conv_id, number, role, text))
                number += 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put("assistant" if before == USER else "user", "")
                    at += 1

            own = batch[["conv_id", "role", "text", "audit"]].astype(object)
            for key, role, text, plan in own.where(own.notna(), None).itertuples(index=False):
                if plan is not None:
                    conv_id, audit, at, number, before = key, plan, 0, 0, NOTHING
                else:
                    letter = audit[at]
                    at += 1
                    if letter != "D":
                        put(role if letter == "K" else "assistant" if before == USER else "user", text)
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"])

    return merged.mapInPandas(repair, "conv_id string, turn long, role string, text string").withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
