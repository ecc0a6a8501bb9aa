"""SimHash near-duplicates, found around the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from streamstats.llm.components import connected_components
from streamstats.llm.expressions import row_key
from streamstats.llm.storage import stored

HASH_SEED = 42

#: A fingerprint's 64 bits in three blocks (first bit, width). Up to five differing bits
#: leave one block with at most one of them.
BLOCKS = ((0, 23), (23, 23), (46, 18))
MOST_BITS = 5

#: The binary Golay code: 23 bits, 12 of them free. Its 4,096 words cover the whole space:
#: every 23-bit value lies within three bits of exactly one of them.
CODE_LENGTH, CHECK_BITS, GENERATOR, COVER_RADIUS = 23, 11, 0b101011100011, 3

SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text shorter than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(last), SHINGLES_AT_ONCE):
        spans = zip(starts[i:], last[i:i + SHINGLES_AT_ONCE])
        hashes = b"".join([xxh64_digest(joined[a:b - 1], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit values by the code's generator; equal for values a code word apart."""
    rest = values.astype(np.int64)
    for bit in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


class AnchorCode:
    """Finds the code words within ``radius`` of a value, by the value's syndrome."""

    def __init__(self, radius: int):
        bits = 1 << np.arange(CODE_LENGTH)
        layer, patterns = np.zeros(1, dtype=np.int64), [np.zeros(1, dtype=np.int64)]
        for _ in range(radius):
            layer = np.unique(layer[:, None] | bits[None, :])
            layer = layer[np.bitwise_count(layer) == len(patterns)]
            patterns.append(layer)
        errors = np.concatenate(patterns)
        syndromes = _syndromes(errors)
        order = np.argsort(syndromes, kind="stable")
        self.errors = errors[order]
        self.first = np.searchsorted(syndromes[order], np.arange((1 << CHECK_BITS) + 1))

    def anchors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``values``, code word) for every code word near one of them."""
        syndromes = _syndromes(values)
        counts = self.first[syndromes + 1] - self.first[syndromes]
        rows = np.repeat(np.arange(len(values)), counts)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return rows, values[rows] ^ self.errors[self.first[syndromes[rows]] + nth]


def _anchored(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, anchor) over all blocks; an anchor is its block and code word."""
    code, rows, anchors = AnchorCode(radius), [], []
    for block, (shift, width) in enumerate(BLOCKS):
        near, word = code.anchors((prints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1))
        rows.append(near)
        anchors.append(word | block << CODE_LENGTH)
    return np.concatenate(rows), np.concatenate(anchors)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i]; ``parent`` holds each node's set's least node."""
    while True:
        a_root, b_root = parent[a], parent[b]
        differ = a_root != b_root
        if not differ.any():
            return
        np.minimum.at(parent, np.maximum(a_root, b_root)[differ], np.minimum(a_root, b_root)[differ])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def link_group(homes: np.ndarray, visitors: np.ndarray, max_bits: int, at_once: int = 1 << 21) -> pd.DataFrame:
    """Links (a, b) that connect all fingerprints of one anchor within ``max_bits`` of each other.

    Every pair of a home and a visitor is compared; of the links found, a spanning set is
    returned, at most one for each fingerprint.
    """
    nodes = np.unique(np.concatenate([homes, visitors]))
    home_at, visitor_at = np.searchsorted(nodes, homes), np.searchsorted(nodes, visitors)
    parent = np.arange(len(nodes))
    step = max(1, at_once // max(1, len(visitors)))
    for i in range(0, len(homes), step):
        h, v = np.nonzero(np.bitwise_count(homes[i:i + step, None] ^ visitors[None, :]) <= max_bits)
        _merge(parent, home_at[i:i + step][h], visitor_at[v])
    moved = parent != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved].view(np.int64), "b": nodes[parent[moved]].view(np.int64)})


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, group_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints.print`` at most ``max_bits`` apart.

    Each fingerprint's home is its nearest anchor in every block; it also visits every
    anchor within the covering radius plus one. Two fingerprints within ``max_bits``
    differ in at most one bit of some block, so there one visits the other's home. An
    anchor with more than ``group_rows`` homes is cut into a grid of slices, each pair of
    slices compared by a task of its own. The table of grid sizes has at most one entry
    for each of the code's anchors.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, anchor = _anchored(batch["print"].to_numpy().view(np.uint64), COVER_RADIUS)
            found, n = np.unique(anchor, return_counts=True)
            yield pd.DataFrame({"anchor": found, "n": n})

    crowded = prints.mapInPandas(homes, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter(
        F.col("n") > group_rows).collect()
    slices = {row["anchor"]: -(-row["n"] // group_rows) for row in crowded}
    # Sparse anchors share a task, since each task group costs about as much as 10,000 comparisons.
    n_groups = min(len(BLOCKS) << CODE_LENGTH - CHECK_BITS, prints.count() // (group_rows // 20) + 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            for radius, home in ((COVER_RADIUS, True), (COVER_RADIUS + 1, False)):
                rows, anchor = _anchored(own, radius)
                found = own[rows]
                cut = np.array([slices.get(a, 1) for a in anchor]) if slices else np.ones(len(anchor), dtype=np.int64)
                # A home takes a row of the grid, a visitor a column.
                copies = np.repeat(np.arange(len(found)), cut)
                nth = np.arange(len(copies)) - np.repeat(np.cumsum(cut) - cut, cut)
                mine = (found[copies] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % cut[copies]
                cell = mine * cut[copies] + nth if home else nth * cut[copies] + mine
                yield pd.DataFrame({"anchor": anchor[copies], "cell": cell, "print": found[copies].view(np.int64), "home": home})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("anchor", kind="stable")
        own, home = group["print"].to_numpy().view(np.uint64), group["home"].to_numpy(dtype=bool)
        edges = np.flatnonzero(np.diff(group["anchor"].to_numpy())) + 1
        return pd.concat([link_group(own[a:b][home[a:b]], own[a:b][~home[a:b]], max_bits)
                          for a, b in zip(np.r_[0, edges], np.r_[edges, len(own)])])

    dealt = prints.mapInPandas(deal, "anchor long, cell long, print long, home boolean")
    shared = F.pmod(F.xxhash64("anchor"), F.lit(n_groups)).alias("group")
    return dealt.groupBy(shared, "cell").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, print, component_id, row_key, root) for each row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. Equal fingerprints are
    compared once, whatever the number of copies. Null and empty texts share fingerprint
    0 and are linked like any other; a row without an id is returned with its component,
    which is null if no row in it has an id; an empty table gives an empty result.
    ``root`` names the component without regard to ids, and ``row_key`` the row: only rows
    with equal id and text share one.
    """
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "row_key": batch["row_key"], "print": found})

    own = stored(docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("row_key")).mapInPandas(
        prints, "doc_id long, row_key long, print long"), "simhash")
    distinct = stored(own.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(similar_fingerprints(distinct.select("print"), max_bits))
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = stored(grouped.join(least, "root").select("print", "component_id", "root"), "simhash-components")
    return own.join(components, "print").select("doc_id", "print", "component_id", "row_key", "root")


def keep_first_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest doc_id.

    Rows without an id stay only where their group has no other; among rows with equal
    ids, and among repeated rows, one stays. Null and empty texts form one group.
    """
    found = near_duplicates(docs, shingle, max_bits).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = found.groupBy("root").agg(F.min("row_key").alias("_key")).select("_key")
    # What stays grows with the corpus, so this is a sort-merge join at every size.
    left = docs.withColumn("_key", row_key()).join(first.hint("merge"), "_key", "left_semi")
    return left.dropDuplicates(["_key"]).select(docs.columns)
