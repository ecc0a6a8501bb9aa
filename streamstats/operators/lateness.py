"""Zero-grace lateness on tumbling windows, exact and in arrival order.

A record is late when its window has closed: its window end is at or before
the *stream time* of its topic partition, the largest timestamp of any record
at a lower offset there. Arrival order is offset order.

A plain running maximum over a whole topic partition would run in one task per
partition. Instead offsets are cut into blocks: each block's maximum is taken,
prefix maxima over those few block rows give the stream time at the start of a
block, and a running maximum inside each block (a window per block) finishes
the job. Stored copies are collapsed first by a hash aggregate that combines
them map-side, so even a record stored a huge number of times never gathers
in one task; the narrow rows then shuffle once by (topic, partition, block),
which serves both windows and the join with the block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions.times import window_end, window_start
from streamstats.operators.records import distinct_copies

DEFAULT_BLOCK = 1 << 16


def with_stream_time(records: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct records with ``stream_time``: the largest timestamp at a lower
    offset in the same topic partition (null for the first record)."""
    scope = ["topic", "partition"]
    extra = [c for c in records.columns if c not in (*scope, "offset", "timestamp")]
    narrow = distinct_copies(records.select(*scope, "offset", "timestamp", *extra))
    blocked = narrow.withColumn("_block", F.expr(f"offset div {int(block)}")).repartition(*scope, "_block")
    before = Window.partitionBy(*scope, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", F.max("timestamp").over(before))
    block_max = blocked.groupBy(*scope, "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy(*scope).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*scope, "_block", F.max("_block_max").over(earlier).alias("_prefix"))
    joined = within.join(prefix, [*scope, "_block"])
    return joined.withColumn("stream_time", F.greatest("_prefix", "_within")).drop("_block", "_within", "_prefix")


def mark_late(records: DataFrame, seconds: int = 10, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct records with ``window_start``, ``window_end``, ``stream_time`` and ``late``."""
    timed = with_stream_time(records, block)
    timed = timed.withColumn("window_start", window_start(F.col("timestamp"), seconds)).withColumn(
        "window_end", window_end(F.col("timestamp"), seconds)
    )
    return timed.withColumn("late", F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False)))


def drop_late(records: DataFrame, seconds: int = 10, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct records whose window was still open on arrival, with ``window_start``."""
    return mark_late(records, seconds, block).where(~F.col("late")).drop("late", "stream_time", "window_end")


def late_share(records: DataFrame, seconds: int = 60, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic partition and UTC hour of record time: records, records a
    zero-grace count would drop, and their share; a guide for choosing grace."""
    marked = mark_late(records.select("topic", "partition", "offset", "timestamp"), seconds, block)
    per_hour = marked.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late")
    )
    return per_hour.withColumn("late_share", F.col("late") / F.col("records"))


def late_records(records: DataFrame, seconds: int = 60, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records a zero-grace count would drop, with the stream time that closed their window."""
    late = mark_late(records.select("topic", "partition", "offset", "timestamp"), seconds, block).where(F.col("late"))
    return late.select("topic", "partition", "offset", "timestamp", "window_end", "stream_time")
