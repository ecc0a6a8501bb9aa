"""Passages that repeat across documents, found with a full-text index for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from streamstats.llm.expressions import row_key
from streamstats.llm.fm_index import FMIndex
from streamstats.llm.storage import stored

#: Words in a gram; grams only choose which windows to look at.
GRAM = 8
#: Windows in a stretch of text at most: a search takes as many steps as its longest stretch needs.
STRETCH = 32
FACTOR = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh64_digest, words)), dtype=">u8").astype(np.uint64)


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` codes in a row; equal ones hash alike wherever they stand."""
    if len(codes) < length:
        return np.zeros(0, dtype=np.uint64)
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(codes) - 1, FACTOR, dtype=np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(codes) - length, pow(FACTOR, -1, 1 << 64), dtype=np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(codes * power)]
    mixed = (sums[length:] - sums[:-length]) * inverse
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def window_anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """For every window its gram of least hash. Equal windows have equal anchors, and neighbours mostly share theirs."""
    least = rolling_hashes(codes, min(GRAM, window))
    width, reach = window - min(GRAM, window) + 1, 1
    while reach < width:  # minima over twice the width, from two that overlap
        shift = min(reach, width - reach)
        least = np.minimum(least[:-shift], least[shift:]) if len(least) > shift else least[:0]
        reach += shift
    return least


def _stretches(anchors: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the runs of windows with one and the same anchor among ``shared``, cut after :data:`STRETCH`."""
    edges = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True]) if len(anchors) else np.zeros(1, dtype=np.int64)
    hit = np.isin(anchors[edges[:-1]], shared)
    for a, b in zip(edges[:-1][hit].tolist(), edges[1:][hit].tolist()):
        for start in range(a, b, STRETCH):
            yield start, min(start + STRETCH, b)


def repeated_spans(docs: DataFrame, window: int = 50, shard_words: int = 1 << 20) -> DataFrame:
    """(_key, start, end): where rows of ``docs`` (_key, doc, text) repeat a document of smaller ``doc``.

    Positions count words. Together the spans of a row cover exactly its windows of
    ``window`` words that also stand in an earlier document.

    1. Every window has an anchor gram, and equal windows have equal ones. Windows whose
       anchor no other document holds are unique and are not looked at again.
    2. The stretches of text around the other anchors are dealt to shards by anchor.
       Copies of a stretch are combined before they are shuffled and belong to the first
       document with it, so a passage that a third of all documents share is held once.
    3. Each shard indexes its stretches and streams them through the index, which reports
       what an earlier document holds. A stretch is asked for twice if it has copies: for
       its first document, and for all later ones.
    """
    own = docs.select("_key", "doc", "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(window_anchors(word_codes(split_words(t)), window)) for t in batch["text"]]
            n = [len(x) for x in found]
            yield pd.DataFrame({"_key": np.repeat(batch["_key"].to_numpy(), n), "doc": np.repeat(batch["doc"].to_numpy(), n),
                                "anchor": np.concatenate(found).view(np.int64)})

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc, text, shared in batch[["_key", "doc", "text", "shared"]].itertuples(index=False):
                codes = word_codes(split_words(text))
                found = window_anchors(codes, window)
                short = codes.astype(np.uint32)
                for a, b in _stretches(found, np.asarray(shared).view(np.uint64)):
                    held = short[a:b + window - 1].tobytes()
                    rows.append((key, doc, a, found[a].view(np.int64), xxh64_intdigest(held) - (1 << 63), held))
            yield pd.DataFrame(rows, columns=["_key", "doc", "start", "anchor", "content", "codes"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(c, dtype=np.uint32) for c in shard["codes"]]
        first, copied = shard["first"].to_numpy(), np.flatnonzero(shard["first"] < shard["last"])
        asked = np.r_[np.arange(len(codes)), copied]
        query, start, end, _ = FMIndex(codes, first).matches(
            [codes[i] for i in asked], window, np.r_[first, first[copied] + 1])
        rows = shard.iloc[asked[query]]
        return pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "content": rows["content"].to_numpy(),
                             "first": rows["first"].to_numpy(), "later": query >= len(codes), "from": start, "to": end})

    grams = stored(own.mapInPandas(anchors, "_key long, doc long, anchor long"), "passage-anchors")
    shared = grams.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").select("anchor")
    per_row = grams.join(shared, "anchor", "left_semi").groupBy("_key").agg(F.collect_set("anchor").alias("shared"))
    # Sorted at every size: a broadcast that only small inputs allow would tell nothing of large ones.
    places = stored(own.join(per_row.hint("merge"), "_key").mapInPandas(
        stretches, "_key long, doc long, start int, anchor long, content long, codes binary"), "passage-stretches")
    words = (places.agg(F.sum(F.length("codes"))).first()[0] or 0) // 4
    held = places.groupBy("anchor", "content", "codes").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(words // shard_words + 1))
    found = stored(held.withColumn("shard", shard).groupBy("shard").applyInPandas(
        search, "anchor long, content long, first long, later boolean, from int, to int"), "passage-matches")
    spans = places.drop("codes").join(found, ["anchor", "content"]).filter(F.col("later") == (F.col("doc") > F.col("first")))
    return spans.select("_key", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept_text``, ``n_words`` and ``n_removed``.

    Removes every word covered by ``window`` words in a row that also stand in a document
    with a smaller doc_id, judged on the texts as given. Words lie between ASCII white
    space and are compared as they are; kept words are joined by one space. Null and
    empty texts have no words; rows without an id count as the last ones and do not
    repeat each other; the same holds for rows with equal ids; columns of ``docs`` named
    like a result are replaced; an empty table gives an empty result.
    """
    results = {"kept_text": "string", "n_words": "long", "n_removed": "long"}
    keyed = docs.drop(*results).withColumn("_key", row_key())
    # Stored before they are grouped, so that Spark can split the join where one passage is everywhere.
    spans = stored(repeated_spans(keyed.select(
        "_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text"), window), "passage-spans")
    per_row = spans.groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, own in zip(batch["text"], batch.pop("_spans")):
                words = split_words(text)
                n_words.append(len(words))
                if own is not None:
                    at, left = 0, []
                    for span in own:
                        left += words[at:max(at, span["start"])]
                        at = max(at, span["end"])
                    words = left + words[at:]
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                n_removed.append(n_words[-1] - len(words))
            yield batch.assign(kept_text=kept, n_words=n_words, n_removed=n_removed)

    joined = keyed.join(per_row.hint("merge"), "_key", "left").drop("_key")
    schema = ", ".join(f"`{n}` {t}" for n, t in [*keyed.drop("_key").dtypes, *results.items()])
    return joined.mapInPandas(remove, schema)
