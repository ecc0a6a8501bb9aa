"""A compressed full-text index over word sequences, searched backwards for many queries at once."""

from __future__ import annotations

import numpy as np


#: Comes after all documents.
LAST = np.iinfo(np.int64).max


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, dtype=bool)], bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of ``symbols`` in sorted order, by doubling the compared length.

    The first comparison takes as many symbols as fit in a number, and later ones only
    sort the suffixes that are still equal to others.
    """
    bits = int(symbols.max()).bit_length() + 1
    reach = max(62 // bits, 1)
    padded = np.r_[symbols.astype(np.int64) + 1, np.zeros(reach, dtype=np.int64)]
    key = np.zeros(len(symbols), dtype=np.int64)
    for i in range(reach):
        key = key << bits | padded[i:i + len(symbols)]
    rank, left = np.zeros(len(symbols) + 1, dtype=np.int64), np.arange(len(symbols))  # the last one stands for the end
    while len(left):
        order = np.argsort(key)
        left, key = left[order], key[order]
        group = rank[left]
        place = np.arange(len(left))
        new = np.r_[True, key[1:] != key[:-1]]
        old = np.r_[True, group[1:] != group[:-1]]
        # Ranks count from 1 and leave room for all equal suffixes.
        rank[left] = np.maximum(group, 1) + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(
            np.where(old, place, 0))
        left = left[~new | ~np.r_[new[1:], True]]
        key = rank[left] * (len(symbols) + 1) + rank[np.minimum(left + reach, len(symbols))]
        reach *= 2
    order = np.empty(len(symbols), dtype=np.int64)
    order[rank[:-1] - 1] = np.arange(len(symbols))
    return order


class FMIndex:
    """The passages of some documents, as a wavelet tree over their sorted suffixes' preceding words.

    ``passages`` are arrays of word codes and ``owners`` the first documents that hold them.
    """

    def __init__(self, passages: list[np.ndarray], owners: list[int]):
        self.words = np.unique(np.concatenate(passages))
        ends = np.cumsum([len(p) + 1 for p in passages])
        text = np.zeros(ends[-1], dtype=np.int64)  # 0 ends each passage
        inner = np.ones(len(text), dtype=bool)
        inner[ends - 1] = False
        text[inner] = np.searchsorted(self.words, np.concatenate(passages)) + 1
        # Ends differ from each other here, so that copies of a passage are told apart as soon as they end.
        order = suffix_order(np.where(inner, text + len(ends), np.cumsum(~inner)))
        least = np.repeat(np.array(owners, dtype=np.int64), np.diff(np.r_[0, ends]))[order]
        self.first_owners = [least]  # of 1, 2, 4, ... suffixes in a row
        while 2 * len(self.first_owners[-1]) > len(least) + 1:
            reach = 1 << len(self.first_owners) - 1
            self.first_owners.append(np.minimum(self.first_owners[-1][:-reach], self.first_owners[-1][reach:]))
        self.size = len(text)
        preceding = text[order - 1]
        n_symbols = len(self.words) + 1
        self.shifts = list(range(n_symbols.bit_length() - 1, -1, -1))
        self.levels, self.zeros, rest = [], [], preceding
        for shift in self.shifts:
            bit = (rest >> shift & 1).astype(bool)
            self.levels.append(Bits(bit))
            self.zeros.append(int((~bit).sum()))
            rest = np.concatenate([rest[~bit], rest[bit]])
        symbols = np.arange(n_symbols)
        smaller = np.r_[0, np.cumsum(np.bincount(preceding, minlength=n_symbols))[:-1]]
        self.base = np.zeros(n_symbols, dtype=np.int64)
        self.base = smaller - self.step_back(symbols, np.zeros(n_symbols, dtype=np.int64))

    def step_back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes before position ``at`` land once ``symbol`` is put in front of them."""
        code = symbol
        for shift, level, zeros in zip(self.shifts, self.levels, self.zeros):
            ones = level.ones(at)
            at = np.where(code >> shift & 1, ones + zeros, at - ones)
        return at + self.base[symbol]

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first document among the suffixes from ``low`` up to ``high``; beyond all documents if there are none."""
        found = np.full(len(low), LAST, dtype=np.int64)
        power = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
        for k in np.unique(power).tolist():
            own = np.flatnonzero((power == k) & (low < high))
            table = self.first_owners[k]
            found[own] = np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return found

    def matches(self, queries: list[np.ndarray], least: int, before: np.ndarray | None = None,
                probe: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(query, start, end, owner) of the stretches of ``least`` or more words that a document of the index
        holds, for each query one that comes before ``before``. ``owner`` is the first such document.

        Each query is searched from its end to its start, all queries at once. A window of
        ``least`` words is probed first: its first ``probe`` words are searched backwards,
        and where they fail, no window that holds the failing words needs a look. If they
        are found, the search starts again at the window's end and extends the match by one
        word at a time, for as long as an earlier document holds it. Together the stretches
        cover every ``least`` words in a row that occur in an earlier document.
        """
        if not queries:
            return (np.zeros(0, dtype=np.int64),) * 4
        probe = min(probe, least - 1)
        flat = np.concatenate(queries)
        place = np.minimum(np.searchsorted(self.words, flat), len(self.words) - 1)
        symbols = np.where(self.words[place] == flat, place + 1, 0)
        stop = np.cumsum([len(q) for q in queries])
        start = np.r_[0, stop[:-1]]
        limits = np.full(len(queries), LAST) if before is None else np.asarray(before, dtype=np.int64)
        lane = np.flatnonzero(stop - start >= least)
        end, probing = stop[lane], np.full(len(lane), probe > 0)
        at = end - (least - probe) * probing
        low, high = np.zeros(len(lane), dtype=np.int64), np.full(len(lane), self.size)
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, dtype=np.int64),) * 4]
        while len(lane):
            symbol = symbols[at - 1]
            bounds = self.step_back(np.r_[symbol, symbol], np.r_[low, high])
            new_low, new_high = bounds[:len(lane)], np.where(symbol > 0, bounds[len(lane):], 0)
            held = self.first_owner(new_low, new_high) < limits[lane]
            at, low, high = at - held, np.where(held, new_low, low), np.where(held, new_high, high)
            passed = held & probing & (at == end - least)
            over = ~held | (~probing & (at == start[lane]))
            report = np.flatnonzero(over & ~probing & (end - at >= least))
            if len(report):
                found.append((lane[report], at[report], end[report], self.first_owner(low[report], high[report])))
            if over.any() or passed.any():
                # Windows that hold the word before ``at`` and reach as far as the search began are out.
                last = np.where(probing, end - least + probe, end) - 1
                # A search that failed at once will do so again one word on; a probe would only delay that.
                again = (probe > 0) & (probing | (end - at >= probe))
                end = np.where(over, np.minimum(last, at - 1 + least), end)
                probing = np.where(over, again, probing & ~passed)
                fresh = over | passed
                at = np.where(fresh, end - (least - probe) * probing, at)
                low, high = np.where(fresh, 0, low), np.where(fresh, self.size, high)
                go = end - start[lane] >= least
                lane, end, at, low, high, probing = (x[go] for x in (lane, end, at, low, high, probing))
        query, at, end, owner = (np.concatenate(x) for x in zip(*found))
        return query, at - start[query], end - start[query], owner
