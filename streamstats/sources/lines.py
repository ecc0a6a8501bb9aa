"""Landed text files as unkeyed records, one per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamstats.operators.envelopes import json_scalar, string_envelope
from streamstats.session import work_dir

DEFAULT_TOPIC = "lines"


def strip_carriage_return(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, "\r\\z", "")


def line_records(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each line as an unkeyed record whose value is a string-schema envelope."""
    return lines.select(
        "path",
        "line_no",
        F.lit(None).cast("string").alias("key"),
        F.lit(topic).alias("topic"),
        string_envelope(strip_carriage_return(F.col("value"))).alias("value"),
        "modified_at",
    )


def json_lines(lines: DataFrame) -> DataFrame:
    """Each line as a schemaless JSON message: the line as a JSON string literal."""
    return lines.select("path", "line_no", json_scalar(strip_carriage_return(F.col("value"))).alias("value"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files on disk as numbered lines: ``path``, ``line_no``
    (1-based), ``value`` (without the line feed) and ``modified_at``.

    A final line feed does not start an extra empty line. Large files are read in blocks by
    many tasks: lines are counted within their block, and the lines of the file's earlier
    blocks come from a table with one row per block.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.monotonically_increasing_id().alias("_row"), "value")
    work_dir(spark)
    rows = rows.checkpoint()  # row ids hold for this division into tasks only, and are used twice
    blocks = rows.groupBy("path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(blocks, ["path", "_block"]).select("path", (F.col("_row") + F.col("_shift")).alias("line_no"), "value", "modified_at")
