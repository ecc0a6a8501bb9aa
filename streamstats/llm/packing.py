"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstats.llm.storage import stored

#: How byte-level tokenizers of this kind cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` file, for an encoder that fills arrays directly.

    The file writes bytes as printable characters: those that are printable in Latin-1
    stand for themselves, and the others, in order, for the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
    ids = [content["model"]["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: merges must come in the order of their ids")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, tokenizer: str, end_id: int = 2) -> np.ndarray:
    """A text's token ids and ``end_id``; a special token's name in the text is that token."""
    ids = load_encoding(tokenizer).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, end_id).astype("<u4")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) for each row of ``docs`` (doc_id, text).

    Documents longer than ``capacity`` are cut into full pieces; only the first may be
    shorter. Null texts hold nothing but the end token.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = token_ids(text, tokenizer, end_id)
                n = len(ids)
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = ids[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, crc32(own), own)[:6 if with_ids else 5])
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def _best_configuration(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length fill one sequence at the highest total price.

    Knapsack by dynamic programming: the best filling of each room either leaves one
    token free or adds one piece to the best filling of what remains.
    """
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        value = best[:room][::-1] + prices[1:room + 1]
        i = int(value.argmax())
        if value[i] > best[room - 1]:
            best[room], pick[room] = value[i], i + 1
        else:
            best[room] = best[room - 1]
    chosen, room = np.zeros(capacity + 1, dtype=np.int64), capacity
    while room:
        chosen[pick[room]] += pick[room] > 0
        room -= max(1, int(pick[room]))
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int, step: float = 0.5, most_rounds: int = 3000) -> list[tuple[int, list[int]]]:
    """Sequences that hold counts[n] pieces of each length n: (how many such, lengths).

    Solves the configuration linear program by multiplicative weights: a length's price
    is its room, a little more for long pieces, which are harder to place, and falls as
    its pieces are covered; each round adds the configuration worth most at current prices. The solution is rounded down,
    and what is left over goes best-fit, longest first. All of this works on the
    histogram, whose size is the capacity.
    """
    left = counts.astype(np.int64).copy()
    lengths = np.flatnonzero(left[:capacity])
    sizes, need, covered = np.arange(capacity + 1), np.maximum(left, 1), np.zeros(capacity + 1)
    amounts: dict[bytes, float] = {}
    for _ in range(most_rounds if len(lengths) else 0):
        behind = lengths[covered[lengths] < need[lengths]]
        if not len(behind):
            break
        prices = np.full(capacity + 1, -np.inf)
        room = sizes[behind] * (1 + 0.1 * sizes[behind] / capacity)
        prices[behind] = room * np.exp(-0.1 * covered[behind] / need[behind])
        config = _best_configuration(prices, capacity)
        used = config > 0
        amount = float((need[used] / config[used]).min()) * step
        amounts[config.tobytes()] = amounts.get(config.tobytes(), 0.0) + amount
        covered += config * amount
    plan: list[tuple[int, list[int]]] = []
    for data, amount in amounts.items():
        config = np.frombuffer(data, dtype=np.int64)
        used = config > 0
        times = min(int(amount), int((left[used] // config[used]).min()))
        if times:
            left -= times * config
            plan.append((times, np.repeat(sizes, config)[::-1].tolist()))
    return plan + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    open_at: dict[int, list[tuple[int, list[int]]]] = {capacity: []}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min((r for r, group in open_at.items() if group and r >= length), default=None)
            if room is None:
                each = capacity // length
                times, rest = divmod(n, each)
                fresh = [(times, each)] * bool(times) + [(1, rest)] * bool(rest)
                for many, k in fresh:
                    open_at.setdefault(capacity - k * length, []).append((many, [length] * k))
                n = 0
                continue
            many, held = open_at[room].pop()
            k = min(room // length, n)
            times = min(many, n // k)
            if times < many:
                open_at[room].append((many - times, held))
            open_at.setdefault(room - k * length, []).append((times, held + [length] * k))
            n -= times * k
    return [x for group in open_at.values() for x in group]


def pack_pieces(pieces: DataFrame, capacity: int = 1024, slice_rows: int = 100_000) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.

    The driver sees the histogram of lengths only, and its plan tells, for each length,
    which sequence takes the n-th piece of it. Pieces get their number n within slices of
    a length, so that a length with very many pieces spreads over tasks. Rows that are
    repeated exactly may swap places on a retry, which changes nothing.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    n_slices = int(counts.max() // slice_rows) + 1
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_slices)))
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(sliced.groupBy("length", "_slice").count().select(
        "length", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")), "packing-slices")

    taken: dict[int, list[tuple[int, int, int, int]]] = {}
    number, held = 0, np.zeros(capacity + 1, dtype=np.int64)
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            k = lengths.count(length)
            taken.setdefault(length, []).append((int(held[length]), number, k, offset))
            held[length] += k * times
            offset += k * length
        number += times
    places = {length: np.array(runs, dtype=np.int64) for length, runs in taken.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch.pop("_nth").to_numpy()
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                runs = places[int(own)]
                first, number, k, at = runs[np.searchsorted(runs[:, 0], nth[rows], side="right") - 1].T
                sequence[rows] = number + (nth[rows] - first) // k
                offset[rows] = at + (nth[rows] - first) % k * own
            yield batch.assign(sequence_id=sequence, offset=offset)

    order = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = sliced.withColumn("_row", F.row_number().over(order)).join(before, ["length", "_slice"])
    numbered = numbered.withColumn("_nth", F.col("_row") - 1 + F.col("_before")).select(*pieces.columns, "_nth")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Places every piece of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, and with
    ``with_ids`` the token ids. Sequences have no gaps. Null and empty texts take one
    token each; null and repeated ids are packed like any other; an empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    return pack_pieces(stored(cut_pieces(docs, tokenizer, capacity, end_id, with_ids), "packing-pieces"), capacity)
