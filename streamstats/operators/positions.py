"""Consumer positions from commit histories, and what they leave unread.

A group's position in a topic partition is the offset of its latest commit
there (ties to the larger offset); it names the next record to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.operators.records import distinct_records

PLACE = ["group_id", "topic", "partition"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition, with that commit's time."""
    latest = commits.groupBy(*PLACE).agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
    return latest.select(*PLACE, F.col("_c.committed_offset").alias("committed_offset"),
                         F.col("_c.committed_at").alias("committed_at"))


def resume_after(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Distinct records of ``topic`` at or after ``group``'s position in their
    partition; every record of partitions where the group never committed.

    One group's positions in one topic are one row per partition, so they are
    broadcast; what was read before is gone ahead of the shuffle that removes copies.
    """
    mine = committed_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    positions = F.broadcast(mine.select("topic", "partition", F.col("committed_offset").alias("_position")))
    joined = records.where(F.col("topic") == topic).join(positions, ["topic", "partition"], "left")
    kept = joined.where(F.col("_position").isNull() | (F.col("offset") >= F.col("_position")))
    return distinct_records(kept.select("key", "value", "topic", "partition", "offset", "timestamp"))


def start_positions(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` starts reading each stored partition of ``topic``, beside its end offset.

    That is its position, or the first stored offset where it has none or one outside what
    is stored (the end itself is a valid position: nothing is unread)."""
    stored = records.where(F.col("topic") == topic).groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("end_offset"))
    mine = committed_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    position = F.col("committed_offset")
    start = F.when(position.between(F.col("_first"), F.col("end_offset")), position).otherwise(F.col("_first"))
    return stored.join(mine.drop("group_id"), ["topic", "partition"], "left").select(
        "topic", "partition", start.alias("start_offset"), "end_offset", "committed_at")


def commit_after(written: DataFrame, group: str) -> DataFrame:
    """New commits for ``group`` once ``written`` records are safely stored:
    per topic partition, the offset after the last one written."""
    return written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
        F.lit(None).cast("string").alias("metadata"), F.current_timestamp().alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per group and committed topic partition: position, stored end offset and unread records.

    ``records`` holds the coordinates of every stored topic. Unread records are
    counted without pairing every record with every group: offsets are cut into
    blocks, whole blocks after a position are counted from a table of
    per-block counts (records / ``block`` rows), and only the records of the
    block holding a position are compared with it.
    """
    positions = committed_positions(commits).select(*PLACE, F.col("committed_offset").alias("position"))
    positions = positions.withColumn("_block", F.expr(f"position div {int(block)}"))
    stored = distinct_records(records.select("topic", "partition", "offset")).withColumn(
        "_block", F.expr(f"offset div {int(block)}")
    )
    per_block = stored.groupBy("topic", "partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    ends = stored.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    later = (
        positions.join(per_block.withColumnRenamed("_block", "_b"), ["topic", "partition"])
        .where(F.col("_b") > F.col("_block"))
        .groupBy(*PLACE)
        .agg(F.sum("_n").alias("_later"))
    )
    edge = (
        stored.join(positions, ["topic", "partition", "_block"])
        .where(F.col("offset") >= F.col("position"))
        .groupBy(*PLACE)
        .agg(F.count(F.lit(1)).alias("_edge"))
    )
    unread = F.coalesce(F.col("_later"), F.lit(0)) + F.coalesce(F.col("_edge"), F.lit(0))
    return (
        positions.join(ends, ["topic", "partition"], "left")
        .join(later, PLACE, "left")
        .join(edge, PLACE, "left")
        .select(*PLACE, "position", "end_offset", unread.cast("long").alias("unread"))
    )
