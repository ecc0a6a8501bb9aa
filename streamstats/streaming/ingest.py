"""Landing folders streamed into topic archives: captured feed files and text files.

The file source remembers which files it has read in its checkpoint, so a
restarted query reads only files it has not written yet; the archive writes
each micro-batch under its batch id, so a replayed batch replaces rather than
repeats its records. All records of one file share a partition and keep
their order there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.session import configure, run_dir
from streamstats.sinks.archive import TopicArchive
from streamstats.sources.feed import DEFAULT_TOPIC as FEED_TOPIC
from streamstats.sources.feed import capture_records
from streamstats.sources.lines import DEFAULT_TOPIC as LINES_TOPIC
from streamstats.sources.lines import line_records
from streamstats.sources.tables import stream_table


def _run(stream: DataFrame, name: str, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_feed_captures(spark: SparkSession, data_dir: str, topic: str = FEED_TOPIC, root: str | None = None,
                         partitions: int = 3, files_per_trigger: int | None = None) -> TopicArchive:
    """Append every dispatched event of new capture files to the change-topic archive."""
    configure(spark)
    root = root or run_dir(spark, "feed_ingest")
    archive = TopicArchive(os.path.join(root, "topic"), partitions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = capture_records(batch, topic)
        archive.write_batch(records, batch_id, F.xxhash64("capture_id"), ["timestamp", "capture_id", "seq"])

    _run(stream_table(spark, data_dir, "feed_captures", files_per_trigger), f"feed_ingest_{os.path.basename(root)}",
         os.path.join(root, "checkpoint"), handle)
    return archive


def publish_text_files(spark: SparkSession, data_dir: str, topic: str = LINES_TOPIC, root: str | None = None,
                       partitions: int = 3, files_per_trigger: int | None = None) -> TopicArchive:
    """Append every line of newly landed text as an enveloped, unkeyed record."""
    configure(spark)
    root = root or run_dir(spark, "text_source")
    archive = TopicArchive(os.path.join(root, "topic"), partitions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = line_records(batch, topic).withColumn("timestamp", F.col("modified_at")).drop("modified_at")
        archive.write_batch(records, batch_id, F.xxhash64("path"), ["path", "line_no"])

    _run(stream_table(spark, data_dir, "text_lines", files_per_trigger), f"text_source_{os.path.basename(root)}",
         os.path.join(root, "checkpoint"), handle)
    return archive
