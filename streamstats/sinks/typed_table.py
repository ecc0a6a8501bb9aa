"""A topic of self-describing messages as a table with one typed column per field.

The columns come from the schemas in the messages (:mod:`streamstats.operators.declared`). Each
load writes its records with the columns known by then and publishes the list of columns beside
them. A later load can add columns, which are null in older rows; none is ever dropped or retyped.
Loads may repeat or overlap (:mod:`streamstats.sinks.record_table`).
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.functions import json as J
from streamstats.operators import declared
from streamstats.operators.records import COORDINATES
from streamstats.operators.rows import derive
from streamstats.sinks import fs
from streamstats.sinks.record_table import RecordTable


def refusal(message: Column) -> Column:
    """Why a parsed message is no envelope with declared fields; null when it is one."""
    return (
        F.when(message.isNull(), "value is not one JSON object")
        .when(~J.is_object(message, "$.payload"), "payload is missing or not an object")
        .when(~J.is_object(message, "$.schema"), "schema is missing or not an object")
        .when(~J.is_array(message, "$.schema.fields"), "schema has no list of fields")
    )


class TypedTable:
    """A table under ``root``, loaded from record frames."""

    def __init__(self, root: str):
        self.rows = RecordTable(os.path.join(root, "rows"))
        self.refused = RecordTable(os.path.join(root, "refused"))
        self.catalog = os.path.join(root, "columns")

    def columns(self, spark: SparkSession, before: int | None = None) -> list[declared.DeclaredColumn]:
        """The table's columns after the latest load (below ``before``)."""
        text = fs.latest_version(spark, self.catalog, before)
        return declared.from_text(text) if text else []

    def load(self, records: DataFrame, load_id: int) -> None:
        """Add the records that no earlier load holds.

        A first pass finds the distinct lists of declared fields, and the records to set aside; a
        second one reads the values. Only the distinct field declarations reach the driver: as many
        as the table has columns, and their spellings. Loads must come one after another, with rising ids."""
        spark = records.sparkSession
        parsed = derive(records.select(*COORDINATES, "value", J.parse_document(F.col("value")).alias("_message")),
                        [*COORDINATES, "value", "_message", refusal(F.col("_message")).alias("reason")])
        refused = F.col("reason").isNotNull()
        found = parsed.select(
            *[F.when(refused, F.col(c)).alias(c) for c in (*COORDINATES, "value")], "reason",
            F.when(~refused, F.to_json(J.field(F.col("_message"), "$.schema.fields"))).alias("_fields")).distinct().persist()
        try:
            columns = declared.merge(self.columns(spark, load_id), self._declarations(found), [*COORDINATES, "load"])
            messages = parsed.where(~refused).select(
                *COORDINATES, J.field(F.col("_message"), "$.schema").alias("_schema"), J.field(F.col("_message"), "$.payload").alias("_payload"))
            self.rows.append(declared.read_columns(messages, columns, "_schema", "_payload"), load_id)
            self.refused.append(found.where(refused).select(*COORDINATES, "reason", "value"), load_id)
        finally:
            found.unpersist()
        fs.publish_version(spark, self.catalog, load_id, declared.to_text(columns))

    @staticmethod
    def _declarations(found: DataFrame) -> list[dict]:
        """The distinct declarations in the lists ``_fields``."""
        fields = F.explode(F.try_variant_get(F.try_parse_json("_fields"), "$", "array<variant>"))
        distinct = found.select(fields.alias("_field")).select(F.to_json("_field").alias("_field")).distinct()
        declarations = [json.loads(row[0]) for row in distinct.orderBy("_field").collect() if row[0]]
        return [d for d in declarations if isinstance(d, dict)]

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows with all columns."""
        return self.rows.read(spark, declared.row_type(self.columns(spark)).fields)

    def read_json(self, spark: SparkSession) -> DataFrame:
        """Each row as one JSON object of all declared names, nulls included."""
        named = declared.by_name(self.columns(spark))
        return self.read(spark).select(*COORDINATES, F.to_json(named, {"ignoreNullFields": "false"}).alias("row_json"))

    def refused_records(self, spark: SparkSession) -> DataFrame:
        """Records that are no envelope with declared fields, with the reason."""
        return self.refused.read(spark, [T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())])

    def conflicts(self, spark: SparkSession) -> DataFrame:
        """Names that messages declare with different types."""
        return spark.createDataFrame(declared.conflicts(self.columns(spark)), "field string, types array<string>")
