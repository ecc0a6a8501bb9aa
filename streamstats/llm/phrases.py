"""Phrases whose words stand together more often than chance would have them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.llm.storage import stored

#: Capitals A-Z become small letters, a tab a space, and what ends a piece of text a line feed.
FOLDED = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
#: Different keys that a task counts before it hands them on.
HELD = 1 << 19
#: Bytes of text, or of its codes, that a task looks at together.
PORTION = 1 << 21


def _data(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all ``values`` in a row, and where each begins and the last one ends."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[values.offset:values.offset + len(values) + 1]
    return memoryview(data or b"")[at[0]:at[-1]], at - at[0]


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows, about :data:`PORTION` bytes of ``column`` at a time."""
    for batch in batches:
        if batch.num_rows:
            portion = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in small letters, with a line feed between pieces, and how many each text has."""
    data, at = _data(texts)
    folded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(bytes(data).translate(FOLDED))])
    split = pc.split_pattern(pc.replace_substring(folded, "\n", " \n "), " ")
    words, ends = split.flatten(), split.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(filled)), np.diff(np.concatenate([[0], np.cumsum(filled)])[ends])


def _summed(counts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sums the column ``a`` of rows that are equal otherwise, as far as :data:`HELD` rows at a time allow."""
    held: list[pa.Table] = []
    for table in counts:
        held.append(table)
        if sum(t.num_rows for t in held) > HELD:
            held = [_total(held)]
            if held[0].num_rows > HELD // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _total(held).to_batches()


def _total(tables: list[pa.Table]) -> pa.Table:
    names = tables[0].column_names
    summed = pa.concat_tables(tables).group_by(names[:-1], use_threads=False).aggregate([(names[-1], "sum")])
    return summed.select([*names[:-1], f"{names[-1]}_sum"]).rename_columns(names)


class DoubleArray:
    """A trie in two arrays: the child of ``state`` by ``symbol`` is the slot ``base[state] + symbol``,
    if ``check`` names ``state`` as that slot's parent. State 0 is dead, 1 the root; symbols start at 1."""

    def __init__(self, symbols: int):
        self.symbols = symbols
        self.base = np.zeros(2 * symbols + 1024, dtype=np.int32)
        self.check = np.zeros_like(self.base)
        self.check[:2] = -1
        self.low = 2

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Where all of ``state`` go by their ``symbol``, at once."""
        slot = self.base[state] + symbol
        return np.where((self.check[slot] == state) & (state > 0), slot, 0)

    def _reach(self, slot: int) -> None:
        """Makes room for the children of any base up to ``slot``."""
        missing = slot + self.symbols + 1 - len(self.base)
        if missing > 0:
            more = np.zeros(max(missing, len(self.base)), dtype=np.int32)
            self.base, self.check = np.concatenate([self.base, more]), np.concatenate([self.check, more])

    def _room(self, symbols: np.ndarray) -> int:
        """A base whose slots for ``symbols`` are all free. The more symbols, the fewer bases are tried at once."""
        width = max(1, min(128, (1 << 18) // len(symbols)))
        while True:
            self._reach(self.low + width)
            tried = np.arange(self.low, self.low + width)
            taken = (self.check[tried[:, None] + symbols] != 0).any(axis=1)
            if not taken.all():
                return int(tried[np.argmin(taken)])
            self.low += width

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """New states below ``parents``, each of which gets all its children in one call.

        Parents with most children are placed first; only children fill the gaps they leave.
        """
        states = np.zeros(len(parents), dtype=np.int64)
        order = np.argsort(parents, kind="stable")
        first = np.flatnonzero(np.diff(parents[order], prepend=-1))
        sizes = np.diff(first, append=len(order))
        size = 0
        for at in (i for i in np.argsort(-sizes, kind="stable") if sizes[i] > 1):
            group = order[first[at]:first[at] + sizes[at]]
            if len(group).bit_length() != size:
                size, self.low = len(group).bit_length(), 2
            base = self._room(symbols[group])
            self.base[parents[group[0]]] = base
            states[group] = base + symbols[group]
            self.check[states[group]] = parents[group]
        single = order[first[sizes == 1]]
        if len(single):
            self._reach(len(self.check) + len(single))
            free = np.flatnonzero(self.check[self.symbols + 2:] == 0)[:len(single)] + self.symbols + 2
            self.base[parents[single]] = free - symbols[single]
            self.check[free], states[single] = parents[single], free
        self._reach(int(self.base.max()))
        return states


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """(lang, words, a, n): phrases of up to ``longest`` words found ``least`` times or more in the texts
    of a language, their count ``a``, and the language's number of words ``n``.

    A phrase can only be frequent if all but its last word and all but its first word are.
    So phrases grow by a word at a time: the frequent ones so far go to every task as a
    double-array trie, all positions of a batch of texts move through it together, one
    word a step, and where a position and the next one both end in a frequent phrase, the
    two make up a candidate. Tasks count their candidates, and the counts are summed.

    At most one in ``least`` words starts a frequent phrase of a given length, which
    bounds what is broadcast; raise ``least`` with the corpus. The driver holds phrases
    as numbers only, and tasks spell them out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[pa.Table]:
            for part in _portions(batches, "text"):
                words, each = pieces(part["text"])
                lang = part["lang"].take(pa.array(np.repeat(np.arange(len(each)), each)))
                found = pa.table({"lang": lang, "word": words, "a": np.ones(len(words), dtype=np.int64)})
                found = _total([found.filter(pc.not_equal(words, b"\n"))])
                yield found
                yield _total([found.set_column(1, "word", pa.nulls(len(found), pa.binary()))])

        return _summed(counts())

    found = texts.mapInArrow(count_words, "lang string, word binary, a long").groupBy("lang", "word").agg(
        F.sum("a").alias("a")).filter((F.col("a") >= least) | F.col("word").isNull()).toArrow()
    totals = found.filter(pc.is_null(found["word"])).sort_by("lang")
    names, sizes = totals["lang"].combine_chunks(), totals["a"].combine_chunks()
    found = found.filter(pc.is_valid(found["word"]))
    spelt = found["word"].combine_chunks().dictionary_encode()
    place, a = spelt.indices.to_numpy(), found["a"].to_numpy()
    ranked = np.argsort(-np.bincount(place, weights=a, minlength=len(spelt.dictionary)), kind="stable")
    last = np.argsort(ranked)[place] + 1  # common words have low numbers, so tries are dense
    lang = pc.index_in(found["lang"].combine_chunks(), value_set=names).to_numpy()
    vocabulary = spark.sparkContext.broadcast((names, sizes, spelt.dictionary.take(pa.array(ranked))))
    symbols = len(ranked)
    del found, spelt, place

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, _, known = vocabulary.value
        for part in _portions(batches, "text"):
            words, each = pieces(part["text"])
            codes = pc.add(pc.fill_null(pc.index_in(words, value_set=known), -1), 1).to_numpy().astype(np.int32)
            codes = np.insert(codes, np.cumsum(each), 0)
            ends = np.concatenate([[0], np.cumsum(each + 1) * 4]).astype(np.int32)
            lang = pc.fill_null(pc.index_in(part["lang"], value_set=names), 0)  # a language without words has no phrases
            yield pa.record_batch({"lang": lang, "codes": pa.Array.from_buffers(
                pa.binary(), len(each), [None, pa.py_buffer(ends), pa.py_buffer(codes)])})

    encoded = stored(texts.mapInArrow(encode, "lang int, codes binary"), "phrase-texts")
    trie = DoubleArray(symbols + len(names))
    roots = trie.add(np.ones(len(names), dtype=np.int64), symbols + 1 + np.arange(len(names)))
    state, codes = trie.add(roots[lang], last), last[:, None].astype(np.int32)
    levels = [_level(lang, codes, a)]
    for length in range(2, longest + 1):
        if not len(state):
            break
        sent = spark.sparkContext.broadcast((trie, roots))

        def count_candidates(batches: Iterator[pa.RecordBatch], depth: int = length - 1, sent=sent) -> Iterator[pa.RecordBatch]:
            trie, roots = sent.value

            def counts() -> Iterator[pa.Table]:
                for part in _portions(batches, "codes"):
                    data, ends = _data(part["codes"])
                    flat = np.concatenate([np.frombuffer(data, dtype=np.int32), np.zeros(depth, dtype=np.int32)])
                    state = np.repeat(roots[part["lang"].to_numpy()], np.diff(ends) // 4)
                    for at in range(depth):
                        state = trie.step(state, flat[at:at + len(state)])
                    both = (state[:-1] > 0) & (state[1:] > 0)
                    keys, n = np.unique(state[:-1][both].astype(np.int64) << 32 | state[1:][both], return_counts=True)
                    yield pa.table({"key": keys, "a": n.astype(np.int64)})

            return _summed(counts())

        found = encoded.mapInArrow(count_candidates, "key long, a long").groupBy("key").agg(
            F.sum("a").alias("a")).filter(F.col("a") >= least).toArrow()
        sent.unpersist()
        key, a = found["key"].to_numpy(), found["a"].to_numpy()
        order = np.argsort(state)
        head, tail = (order[np.searchsorted(state, part, sorter=order)] for part in (key >> 32, key & 0xFFFFFFFF))
        lang, codes = lang[head], np.column_stack([codes[head], codes[tail, -1]])
        state = trie.add(key >> 32, codes[:, -1].astype(np.int64))
        levels.append(_level(lang, codes, a))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, known = vocabulary.value
        for batch in batches:
            codes = batch["codes"]
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(codes).to_numpy())]).astype(np.int32)
            words = known.take(pc.subtract(codes.flatten(), 1)).cast(pa.string())
            yield pa.record_batch({"lang": names.take(batch["lang"]), "words": pa.ListArray.from_arrays(pa.array(ends), words),
                                   "a": batch["a"], "n": sizes.take(batch["lang"])})

    phrases = spark.createDataFrame(pa.concat_tables(levels), "lang int, codes array<int>, a long")
    return phrases.mapInArrow(spell, "lang string, words array<string>, a long, n long")


def _level(lang: np.ndarray, codes: np.ndarray, a: np.ndarray) -> pa.Table:
    """Phrases of one length, each row of ``codes`` the numbers of its words."""
    ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
    return pa.table({"lang": lang.astype(np.int32), "codes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes.ravel())), "a": a})


def _part(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, covered: int = 100) -> DataFrame:
    """The ``most`` strongest phrases of each language of ``docs`` (text, lang), from the strongest.

    Texts are split into pieces at punctuation and line ends, and those into words at
    spaces and tabs; A-Z count as small letters. A phrase of 2 to ``longest`` words counts
    if it is found ``least`` times (``a``) in the ``n`` words of its language. Cut in two
    parts found ``l`` and ``r`` times, it scores 1000 * a * n / (l * r), rounded down; the
    cut with the lowest score counts, the first of equal ones. A phrase goes if a longer
    one that holds it is found at least ``covered`` percent as often.

    Equal scores are ordered by ``a``, then by phrase. Null texts are empty, a null lang is
    ``und``, repeated rows count each time, further columns are ignored; texts without
    frequent phrases, and empty tables, give no rows.
    """
    found = stored(frequent_phrases(docs, longest, least).withColumn("phrase", _part(1, F.size("words"))), "phrases")
    known = found.select("lang", "phrase", "a")
    candidates = found.filter(F.size("words") > 1)
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("head", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.size("words")))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0))) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.filter(F.size("words") > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> struct(i, m))))"
    )).alias("_p")).select("lang", "longer", _part(F.col("_p.i"), F.col("_p.m")).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each part first, so that no task sorts all phrases of a language.
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    best = left.withColumn("_in_part", part).filter(F.col("_in_part") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").cast("long").alias("score"))
