"""Record-frame housekeeping: copies, listings, routing, partitioning, audits.

A record frame has the columns of a broker record: ``key``, ``value``,
``topic``, ``partition``, ``offset`` and ``timestamp``. A record is identified
by its coordinates (topic, partition, offset); rows that share coordinates are
stored copies of one record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATES = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: copies stored at the same coordinates collapse.

    Copies carry equal content, so callers should first project the record to
    the (small) columns they need; the shuffle then moves only those columns.
    The aggregation is partial on the map side.
    """
    return records.dropDuplicates(COORDINATES)


def distinct_copies(rows: DataFrame) -> DataFrame:
    """One row per record, for rows narrowed to values derived from the record.

    Stored copies carry identical content, so their derived rows are identical
    too and a whole-row ``distinct`` collapses them; it groups on the columns
    themselves and so runs as a hash aggregate, where keeping other columns
    alongside the coordinates would need a sort-based one. Rows must include
    the coordinates and no variant columns.
    """
    return rows.distinct()


def list_records(records: DataFrame) -> DataFrame:
    """Every stored row's key, value, partition and offset, copies included."""
    return records.select("key", "value", "partition", "offset")


def route_index(records: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Target index per record: the mapped name of its topic, else the topic itself."""
    mapping = dict(mapping or {})
    if mapping:
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        index = F.coalesce(F.try_element_at(lookup, F.col("topic")), F.col("topic"))
    else:
        index = F.col("topic")
    return records.select(*COORDINATES, index.alias("index"))


def key_partition(key: Column, partitions: int) -> Column:
    """Partition for a record key: a hash of the key text alone, in ``[0, partitions)``."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def keyed_publish(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Re-partition keyed records so that equal keys share a partition.

    Unkeyed records are left out; key and value are unchanged.
    """
    keyed = distinct_copies(records.select(*COORDINATES, "key", "value")).where(F.col("key").isNotNull())
    return keyed.select("key", "value", key_partition(F.col("key"), partitions).alias("partition"))


def delivery_report(records: DataFrame) -> DataFrame:
    """Where records landed, per topic partition.

    ``stored_rows`` counts all rows, ``records`` distinct offsets, then the
    offset and timestamp ranges and the number of distinct non-null keys.
    Exact distinct counts; both are partial aggregates before the shuffle.
    """
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("key").alias("keys"),
    )


def map_values(records: DataFrame, fn) -> DataFrame:
    """Records with ``value`` replaced by ``fn(key, value)``, a Column function."""
    return records.withColumn("value", fn(F.col("key"), F.col("value")))


def select_key(records: DataFrame, fn) -> DataFrame:
    """Records re-keyed by ``fn(key, value)``, a Column function; a later
    grouping on ``key`` shuffles by the new key."""
    return records.withColumn("key", fn(F.col("key"), F.col("value")))
