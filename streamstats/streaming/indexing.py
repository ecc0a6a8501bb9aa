"""Replay-safe indexing of change events by content id.

Each micro-batch keeps the records that are documents with an id, picks per
id the record with the largest (timestamp, partition, offset), and merges the
batch into the index in one bulk write (:class:`DocumentIndex`). Records that
cannot be indexed go to a dead-letter folder with their reason. Positions are
committed by the stream's checkpoint only after the batch's write returns; a
crash replays the batch, and the index skips batch ids it already published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.operators.documents import dead_letter_reason
from streamstats.operators.positions import start_positions
from streamstats.operators.records import COORDINATES
from streamstats.operators.rows import derive, keep_where
from streamstats.session import configure, run_dir
from streamstats.sinks import fs
from streamstats.sinks.document_store import StoreIndex
from streamstats.sinks.index import DocumentIndex
from streamstats.sources.tables import spread, stream_table

ORDER = ["timestamp", "partition", "offset"]


def index_batch(batch: DataFrame, batch_id: int, index: DocumentIndex | StoreIndex, dead_root: str, id_path: str = "$.meta.id",
                counts: str | None = None) -> None:
    """Index one micro-batch of change records by content id. Distinct records received and
    indexed per partition are written to ``counts``, if given."""
    batch = spread(batch)
    parsed = batch.select(*COORDINATES, "timestamp", "value", J.parse_document(F.col("value")).alias("_doc"))
    shaped = parsed.select(*COORDINATES, "timestamp", "value", F.col("_doc").isNotNull().alias("_is_doc"),
                           J.document_id(F.col("_doc"), F.col("value"), id_path).alias("doc_id"))
    reason = dead_letter_reason(F.col("_is_doc"), F.col("doc_id"))
    dead_letters = os.path.join(dead_root, f"batch={int(batch_id)}")
    if isinstance(index, StoreIndex) and not counts:
        records = derive(shaped, ["doc_id", F.col("value").alias("source"), *COORDINATES, "timestamp", reason.alias("reason")])
        unsent = index.deliver(records, batch_id)
        unsent.select(*COORDINATES, F.col("source").alias("value"), "reason").write.mode("overwrite").parquet(dead_letters)
        return
    dead = keep_where(shaped, reason.isNotNull(), [*COORDINATES, "value", reason.alias("reason")])
    docs = keep_where(shaped, reason.isNull(),
                      ["doc_id", F.col("value").alias("source"), "topic", "partition", "offset", "timestamp"])
    shaped.persist()
    try:
        dead.write.mode("overwrite").parquet(dead_letters)
        index.upsert(docs, batch_id)
        if counts:
            distinct = shaped.select(*COORDINATES, "doc_id").distinct()
            distinct.groupBy("topic", "partition").agg(
                F.count(F.lit(1)).alias("received"), F.count("doc_id").alias("indexed")).write.mode("overwrite").parquet(counts)
    finally:
        shaped.unpersist()


class GroupIndexer:
    """Indexes what a consumer group has not read yet, and commits its new positions.

    Each run indexes into the next batch of the index, then stores the commits. A run that
    dies in between leaves the positions as they were: the next one indexes the same
    records again, which changes nothing in the index.
    """

    def __init__(self, root: str, group: str, topic: str, index_name: str = "changes"):
        self.root, self.group, self.topic = root, group, topic
        self.index = DocumentIndex(root, index_name, ORDER)
        self._commits = os.path.join(root, "commits")

    def commits(self, earlier: DataFrame) -> DataFrame:
        """``earlier`` commits and those of this indexer's runs."""
        spark = earlier.sparkSession
        if not fs.exists(spark, self._commits):
            return earlier
        return earlier.unionByName(spark.read.parquet(self._commits).select(*earlier.columns))

    def run(self, records: DataFrame, earlier: DataFrame) -> DataFrame:
        """Index the unread ``records``. Per stored partition: where reading started, records
        received and indexed, and the position committed."""
        spark = records.sparkSession
        batch = (self.index.published(spark) if self.index.manifest(spark) else -1) + 1
        folder = os.path.join(self.root, "runs", str(batch))
        start_positions(records, self.commits(earlier), self.group, self.topic).write.mode("overwrite").parquet(f"{folder}/starts")
        starts = spark.read.parquet(f"{folder}/starts")
        # One row per partition of one topic, so it is broadcast.
        unread = records.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
        index_batch(unread.select(*records.columns), batch, self.index, os.path.join(self.root, "dead_letters"),
                    counts=f"{folder}/counts")
        after_last = F.col("committed_at") + F.expr("INTERVAL 1 MICROSECOND")
        starts.select(
            F.lit(self.group).alias("group_id"), "topic", "partition", F.col("end_offset").alias("committed_offset"),
            F.lit(None).cast("string").alias("metadata"), F.greatest(F.current_timestamp(), after_last).alias("committed_at"),
        ).write.mode("overwrite").parquet(os.path.join(self._commits, f"batch={batch}"))
        done = starts.join(spark.read.parquet(f"{folder}/counts"), ["topic", "partition"], "left")
        number = [F.coalesce(name, F.lit(0)).alias(name) for name in ("received", "indexed")]
        return done.select("topic", "partition", "start_offset", *number, F.col("end_offset").alias("next_offset"))


def index_changes(spark: SparkSession, data_dir: str, index: DocumentIndex | StoreIndex, root: str,
                  files_per_trigger: int | None = None) -> None:
    """Stream the change topic into ``index``, keyed by content id, until caught up."""
    configure(spark)
    source = stream_table(spark, data_dir, "change_records", files_per_trigger)
    query = (
        source.writeStream.queryName(f"change_index_{os.path.basename(root)}")
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .foreachBatch(lambda df, batch_id: index_batch(df, batch_id, index, os.path.join(root, "dead_letters")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def sync_change_index(spark: SparkSession, data_dir: str, index_name: str = "changes", root: str | None = None,
                      files_per_trigger: int | None = None) -> DocumentIndex:
    """Stream the change topic into the content-id index on shared storage until caught up."""
    root = root or run_dir(spark, "change_index")
    index = DocumentIndex(root, index_name, ORDER)
    index_changes(spark, data_dir, index, root, files_per_trigger)
    return index
