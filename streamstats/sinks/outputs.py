"""Main and side outputs written together in one pass, idempotently by batch."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN, DEAD = "main", "dead_letters"


def write_split(rows: DataFrame, dead: Column, root: str, batch_id: int = 0) -> str:
    """Write rows where ``dead`` is false to the main output and the others to
    the dead-letter output, in a single pass over ``rows``.

    Layout: ``<root>/batch=<id>/route=main`` and ``<root>/batch=<id>/route=dead_letters``;
    rewriting a batch id replaces that batch. Returns the folder of the batch.
    """
    folder = os.path.join(root, f"batch={int(batch_id)}")
    routed = rows.withColumn("route", F.when(dead, F.lit(DEAD)).otherwise(F.lit(MAIN)))
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)
    return folder


def read_outputs(spark: SparkSession, folder: str, routes: tuple[str, ...] = (MAIN, DEAD)) -> DataFrame:
    """The rows of the chosen outputs of a written batch, without the route column."""
    written = spark.read.parquet(folder)
    return written.where(F.col("route").isin(list(routes))).drop("route")
