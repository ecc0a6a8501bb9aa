"""Jobs over landed text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamstats.session import configure
from streamstats.sources.lines import json_lines
from streamstats.sources.tables import read_table


def text_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line as a schemaless JSON string message."""
    configure(spark)
    return json_lines(read_table(spark, data_dir, "text_lines"))
