"""A Parquet table with one row per record of a topic, extended load by load.

Loads may repeat or overlap: a record stays in the load that first held it, and a load
written again under its id replaces itself. Only coordinates are compared with earlier loads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.operators.records import COORDINATES, distinct_records
from streamstats.sinks import fs

PLACE = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]


class RecordTable:
    """Rows with the coordinates of their records, under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def append(self, rows: DataFrame, load_id: int) -> None:
        """Add the rows of records that no load with a lower id holds."""
        spark = rows.sparkSession
        new = distinct_records(rows)
        loads = [int(name.removeprefix("load=")) for name in fs.list_names(spark, self.path) if name.startswith("load=")]
        if any(load < load_id for load in loads):
            earlier = self.read(spark, [], keep_load=True).where(F.col("load") < load_id)
            new = new.join(earlier.select(*COORDINATES), COORDINATES, "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(self.path, f"load={int(load_id)}"))

    def read(self, spark: SparkSession, columns: list[T.StructField], keep_load: bool = False) -> DataFrame:
        """Coordinates and ``columns`` of all rows; a column that a load did not have is null there."""
        schema = T.StructType([*PLACE, *columns, T.StructField("load", T.LongType())])
        rows = spark.read.schema(schema).parquet(self.path)
        return rows if keep_load else rows.drop("load")
