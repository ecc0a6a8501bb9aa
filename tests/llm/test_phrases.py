"""Phrase scores against direct counts over small generated texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from streamstats.llm.phrases import DoubleArray, collocations, frequent_phrases

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def strongest(rows, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    common = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {(lang, *words[i:i + m]) for (lang, *words), a in common.items() for m in range(2, len(words))
              for i in range(len(words) - m + 1) if counts[lang, *words[i:i + m]] == a}
    found = {}
    for phrase, a in common.items():
        if phrase not in inside:
            lang, *words = phrase
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, own in found.items() for i, (score, a, p, left, right) in enumerate(sorted(own)[:most])}


def test_phrases_match_direct_counts(spark):
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "hall", "ünï", "x y", "a", "b", "c\x1cd"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", "\r", "! "]

    def text():
        return "".join(w + rng.choice(gaps) for _ in range(rng.randrange(60)) for w in (
            ["New", "York", "city"] if rng.random() < 0.1 else [rng.choice(words)]))

    rows = [(text(), rng.choice(["en", "de", None]), 7) for _ in range(200)]
    rows += [(None, "en", 1), ("", "fr", 1), (" \t", "fr", 1), ("same " * 5000, "long", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase int").repartition(3)
    for least, most in ((5, 1000), (12, 7)):
        assert {tuple(r) for r in collocations(docs, least=least, most=most).collect()} == strongest(
            [r[:2] for r in rows], least, most)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("text is null")).count() == 0


def test_the_driver_holds_phrases_as_numbers(spark):
    texts = [" ".join(f"word{i}" for i in range(at, at + 100)) for at in range(0, 40_000, 100)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(2).localCheckpoint()
    tracemalloc.start()
    try:
        found = frequent_phrases(docs, longest=4, least=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.count() == 40_000 + 400 * (99 + 98 + 97)
    assert peak < 250 * 157_600


def test_a_double_array_holds_what_was_added():
    rng = np.random.default_rng(2)
    trie, known = DoubleArray(50), {}
    states = np.array([1])
    for _ in range(4):
        pairs = np.unique(np.c_[rng.choice(states, 300), rng.integers(1, 51, 300)], axis=0)
        states = trie.add(pairs[:, 0], pairs[:, 1])
        known |= {tuple(pair): state for pair, state in zip(pairs.tolist(), states.tolist())}
    assert len(set(known.values())) == len(known)
    every = np.array([(s, c) for s in [0, 1, *known.values()] for c in range(51)])
    assert trie.step(every[:, 0], every[:, 1]).tolist() == [known.get(tuple(pair), 0) for pair in every.tolist()]
