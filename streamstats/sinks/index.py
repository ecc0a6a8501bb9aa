"""An id-keyed document index on shared storage, with replay-safe bulk upserts.

Merge on read. Each batch writes only its own documents, reduced to the
latest per id, as a delta (``<root>/<index>/delta/batch=<id>``); a read folds
the published deltas into the current base (for each id the document with the
largest order key wins, a partial aggregate); every ``compact_every`` batches
the fold is written as a new base (``base-<id>``). The first batch of an empty index is its
base at once, so a read has nothing to fold until the next one. A small manifest names the base and the last published
batch; each batch publishes a new, immutable manifest file last, and readers
take the newest, so there is always a complete published state. A batch id at or below the published one is a replay and
changes nothing; a delta written but not yet published is ignored by readers
and rewritten by the replay, so a crash between the write and the stream's
commit replays into the same index state. Writes cost the size of the batch;
only compaction reads the whole index.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators.documents import latest_by_id
from streamstats.sinks import fs


class DocumentIndex:
    """Index ``name`` under ``root``; documents have ``doc_id`` and ``source`` plus order columns."""

    def __init__(self, root: str, name: str, order: list[str], compact_every: int = 16):
        self.root = os.path.join(root, name)
        self.name = name
        self.order = order
        self.compact_every = compact_every
        self._manifests = os.path.join(self.root, "_manifest")
        self._deltas = os.path.join(self.root, "delta")

    def manifest(self, spark: SparkSession) -> dict | None:
        text = fs.latest_version(spark, self._manifests)
        return json.loads(text) if text else None

    def published(self, spark: SparkSession) -> int | None:
        """The last batch id applied, or None before the index exists."""
        state = self.manifest(spark)
        return None if state is None else state["last_batch"]

    def ensure(self, spark: SparkSession, like: DataFrame) -> None:
        """Create the index, empty, if it does not exist yet."""
        if self.manifest(spark) is None:
            like.limit(0).write.mode("overwrite").parquet(os.path.join(self.root, "base--1"))
            self._publish(spark, {"base": "base--1", "base_batch": -1, "last_batch": -1})

    def _publish(self, spark: SparkSession, state: dict) -> None:
        fs.publish_version(spark, self._manifests, state["last_batch"], json.dumps(state))

    def _fold(self, spark: SparkSession, state: dict, upto: int) -> DataFrame:
        base = spark.read.parquet(os.path.join(self.root, state["base"]))
        if upto <= state["base_batch"]:
            return base
        deltas = spark.read.parquet(self._deltas)
        deltas = deltas.where((F.col("batch") > state["base_batch"]) & (F.col("batch") <= upto)).drop("batch")
        return latest_by_id(base.unionByName(deltas), "doc_id", self.order).select(*base.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """The index as published: one row per document id."""
        state = self.manifest(spark)
        if state is None:
            raise FileNotFoundError(f"index {self.name} does not exist under {self.root}")
        return self._fold(spark, state, state["last_batch"])

    def upsert(self, docs: DataFrame, batch_id: int) -> bool:
        """Merge ``docs`` as batch ``batch_id``; False when the batch was already applied."""
        spark = docs.sparkSession
        self.ensure(spark, docs)
        state = self.manifest(spark)
        if batch_id <= state["last_batch"]:
            return False
        winners = latest_by_id(docs, "doc_id", self.order).select(*docs.columns)
        base = f"base-{int(batch_id)}"
        as_base = {"base": base, "base_batch": int(batch_id), "last_batch": int(batch_id), "deltas": 0}
        if state["last_batch"] < 0:
            winners.write.mode("overwrite").parquet(os.path.join(self.root, base))
            self._publish(spark, as_base)
            return True
        winners.write.mode("overwrite").parquet(os.path.join(self._deltas, f"batch={int(batch_id)}"))
        state = {**state, "last_batch": int(batch_id), "deltas": state.get("deltas", 0) + 1}
        if state["deltas"] >= self.compact_every:
            self._fold(spark, state, batch_id).write.mode("overwrite").parquet(os.path.join(self.root, base))
            state = as_base
        self._publish(spark, state)
        return True


def count_documents(index: DataFrame, name: str) -> DataFrame:
    """Number of documents in an index."""
    return index.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("index"), "count")
