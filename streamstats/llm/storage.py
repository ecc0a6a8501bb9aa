"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamstats.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared working folder and read back.

    This cuts lineage, so a lost executor costs a re-read and not a re-run, and it
    gives the optimizer the table's true size: a small table is then broadcast by
    the session's own threshold, and a large one is not.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
