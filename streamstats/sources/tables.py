"""Stored tables and their schemas.

Topics are archived as record tables with the columns of a broker record
(the *record frame*). Other inputs are landed as one Parquet table each.
Readers take a folder and a table name; Catalyst prunes the columns a job
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FEED_CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ISSUE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repository", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "change_records": RECORD_SCHEMA,
    "post_records": RECORD_SCHEMA,
    "feed_captures": FEED_CAPTURE_SCHEMA,
    "issue_pages": ISSUE_PAGE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
}

# Where each topic's records are archived.
TOPIC_TABLES = {"site.changes": "change_records", "posts.tracked": "post_records"}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, parse_heavy: bool = False) -> DataFrame:
    """Batch read of a stored table: ``<name>.parquet`` (a file or a folder of
    parts) when present, otherwise every landed ``<name>*.parquet`` file.

    For jobs whose bulk of work is parsing payloads (``parse_heavy``), rows
    are spread round-robin first when the stored layout yields fewer scan
    splits than the session's parallelism (one large row group, say); with
    many splits, or for jobs that do not parse, nothing is added.
    """
    from streamstats.sinks import fs

    path = table_path(folder, name)
    if fs.exists(spark, path):
        df = spark.read.parquet(path)
    else:
        df = spark.read.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
    return spread(df) if parse_heavy else df


def spread(df: DataFrame, bytes_per_task: int = 128 * 1024) -> DataFrame:
    """``df`` spread round-robin when its scan has fewer splits than the session's
    parallelism: one task per ``bytes_per_task`` of stored (compressed) input, at
    most the parallelism, so a small input is not cut into thousands of tasks."""
    from streamstats.sinks import fs

    target = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= target:
        return df
    files = df.inputFiles()
    wanted = target if not files else -(-fs.total_size(df.sparkSession, files) // bytes_per_task)
    wanted = min(target, wanted)
    return df.repartition(wanted) if wanted > current else df


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored table: every file of it is a new input.

    A table is a folder of parts (``<name>.parquet/``) or one or more files beside other
    tables' (``<name>*.parquet``). The file source reads folders, so single files are
    matched by a glob filter. The declared schema applies.
    """
    from streamstats.sinks import fs

    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, name)
    if fs.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
