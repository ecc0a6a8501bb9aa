"""Prepares the documents table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.llm import line_dedup, mixing, packing, quality, simhash
from streamstats.llm.queries import default_tokenizer
from streamstats.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.judge_quality(docs).filter("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts line runs that stand earlier in the corpus, and documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs).filter("n_removed = 0 OR text != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mixing.take_copies(mixing.mix_sources(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 1,024."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
