"""Mixing sources to target weights: how often each document is taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.llm.expressions import word_count
from streamstats.llm.storage import stored
from streamstats.operators.ranking import ordered_positions


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_rate: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take from each source.

    Sources in code point order (null last) weigh ``weights``, repeating, and share the
    sum of all sizes. No target exceeds ``max_rate`` times its source's size: what is
    above is shared by weight among the others until none is above. That is the level
    L for which the targets min(max_rate * size, L * weight) add up to the whole; each
    pass below raises it from sums alone, so any number of sources will do.
    """
    numbered = ordered_positions(sizes.withColumn("_missing", F.col("source").isNull()), [], ["_missing", "source"])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("k") % len(weights)).cast("int"))
    sources = stored(numbered.select("source", "source_size", weight.alias("_weight")), "source-weights")
    cap = F.col("source_size") * F.lit(float(max_rate))
    level = 0.0
    while True:
        above = cap < F.col("_weight") * F.lit(level)
        whole, fixed, rest = sources.agg(
            F.sum("source_size"), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("_weight")))
        ).first()
        raised = ((whole or 0) - (fixed or 0.0)) / rest if rest else level
        if raised <= level:
            break
        level = raised
    return sources.select("source", "source_size", F.least(cap, F.col("_weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_rate: float = 3.0,
                seed: int = 17) -> DataFrame:
    """``docs`` (with doc_id, text, source) and how the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted from its source) and
    ``copies``: floor(rate) plus one more with the rate's fraction as probability, where
    the rate is target / source_size. The draw is a hash of the seed and the row, so
    reruns and retried tasks agree. A column of ``docs`` with one of these names is
    replaced. Null texts have size 0; null sources form one source; rows that are
    repeated exactly are drawn alike; an empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_rate), "source-targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
    return docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("copies", copies)


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each row of :func:`mix_sources` as often as its ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("_copy")
