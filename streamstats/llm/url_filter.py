"""URL rules by host and path, looked up in a cascade of Bloom filters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.storage import stored

#: The engine's bitmap functions cut positions into bitmaps of this many bits.
BITMAP_BITS = 32768


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: its bits, how many hashes a key sets, and the level that seeds them."""

    bits: bytes
    hashes: int
    level: int

    def contains(self, key: Column) -> Column:
        found = F.lit(True)
        bits = F.lit(bytearray(self.bits))
        for position in _positions(key, self.level, self.hashes, len(self.bits) * 8):
            byte = F.conv(F.hex(F.substring(bits, (F.floor((position - 1) / 8) + 1).cast("int"), F.lit(1))), 16, 10)
            found = found & (F.getbit(byte.cast("int"), ((position - 1) % 8).cast("int")) == 1)
        return found


def _positions(key: Column, level: int, hashes: int, n_bits: int) -> list[Column]:
    """Where ``key`` sets its bits, from 1."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) + 1 for i in range(hashes)]


def build_level(keys: DataFrame, n_keys: int, false_share: float, level: int) -> BloomLevel:
    """A Bloom filter over ``keys.key`` that lets ``false_share`` of other keys through."""
    hashes = max(1, round(-math.log2(false_share)))
    n_bitmaps = max(1, math.ceil(n_keys * hashes / math.log(2) / BITMAP_BITS))
    places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, hashes, n_bitmaps * BITMAP_BITS))).alias("p"))
    rows = places.groupBy(F.bitmap_bucket_number("p").alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    filled = {row["n"]: bytes(row["bits"]) for row in rows}
    blank = bytes(BITMAP_BITS // 8)
    return BloomLevel(b"".join(filled.get(i + 1, blank) for i in range(n_bitmaps)), hashes, level)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed`` (both: distinct ``key``).

    The first level holds the listed keys, each next one the keys that the level before
    lets through by mistake, until there are none. The first lets through about half as
    many keys as are listed and the later ones about half of theirs, so the whole takes a
    few bytes per listed key, whatever the size of the universe.
    """
    inside = stored(universe.join(listed, "key", "left_semi"), "url-listed")
    outside = universe.join(listed, "key", "left_anti")
    n_inside = inside.count()
    if not n_inside:
        return []
    n_outside = outside.count()
    share = min(0.5, n_inside / max(1, 2 * n_outside))
    cascade: list[BloomLevel] = []
    encoded, other, n = inside, outside, n_inside
    while n:
        cascade.append(build_level(encoded, n, share, len(cascade)))
        wrong = stored(other.filter(cascade[-1].contains(F.col("key"))), "url-cascade")
        encoded, other, n, share = wrong, encoded, wrong.count(), 0.5
    return cascade


def is_listed(cascade: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the cascade's universe is listed: decided by the first level that lacks it."""
    answer = F.lit(len(cascade) % 2 == 1)
    for i in reversed(range(len(cascade))):
        answer = F.when(cascade[i].contains(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The keys under which a rule can fit: host endings and path beginnings as long as some rule's."""
    hosts = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in sorted({h.count(".") + 1 for h, _ in rules})]))
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for _, p in rules})])
    lengths = F.filter(lengths, lambda n: F.length(path) >= n)
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, block: list[tuple[str, str]], allow: list[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides, and the ``verdict``.

    Rules are (host, path beginning) pairs. A rule fits its host and all subdomains; the
    longest that fits decides, and ``default`` where none does. Null and malformed urls
    have an empty host and path. Repeated rows are judged alike; an empty table gives an
    empty result; columns of ``pages`` named like a result are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), [*block, *allow])
    universe = stored(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    spark = pages.sparkSession

    def cascade(rules: list[tuple[str, str]]) -> list[BloomLevel]:
        listed = spark.range(1).select(F.explode(F.array(*[F.lit(h + p) for h, p in rules])).alias("key"))
        return build_cascade(listed.distinct(), universe) if rules else []

    blocked, allowed = cascade(block), cascade(allow)
    fits = F.filter(F.col("_keys"), lambda k: is_listed(blocked, k) | is_listed(allowed, k))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(
        is_listed(allowed, F.col("rule")), F.lit("allow")).otherwise(F.lit("block"))
    return pages.withColumn("_keys", keys).withColumn("rule", longest).withColumn("verdict", verdict).drop("_keys")
