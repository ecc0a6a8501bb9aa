"""Jobs over consumer commits (``offset_commits``) and the topics they read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamstats.operators import positions
from streamstats.session import configure, run_dir
from streamstats.sources.tables import TOPIC_TABLES, read_table


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's current position per topic partition."""
    configure(spark)
    return positions.committed_positions(read_table(spark, data_dir, "offset_commits"))


def resume_after_commits(spark: SparkSession, data_dir: str, group: str = "index-writer",
                         topic: str = "site.changes") -> DataFrame:
    """The records of ``topic`` that follow ``group``'s committed positions."""
    configure(spark)
    records = read_table(spark, data_dir, TOPIC_TABLES[topic])
    commits = read_table(spark, data_dir, "offset_commits")
    root = run_dir(spark, "resume_after_commits")
    output = os.path.join(root, "output")
    positions.resume_after(records, commits, group, topic).write.mode("overwrite").parquet(output)
    written = spark.read.parquet(output)
    positions.commit_after(written, group).write.mode("append").parquet(os.path.join(root, "commits"))
    return written


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group trails the stored end of each partition it committed in."""
    configure(spark)
    stored = None
    for table in TOPIC_TABLES.values():
        coords = read_table(spark, data_dir, table).select("topic", "partition", "offset")
        stored = coords if stored is None else stored.unionByName(coords)
    return positions.consumer_lag(read_table(spark, data_dir, "offset_commits"), stored)


def index_routing(spark: SparkSession, data_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Target index of every record of the change and post topics."""
    from streamstats.operators.records import distinct_records, route_index

    configure(spark)
    mapping = {"site.changes": "changes"} if mapping is None else mapping
    routed = None
    for table in TOPIC_TABLES.values():
        part = route_index(distinct_records(read_table(spark, data_dir, table).select("topic", "partition", "offset")), mapping)
        routed = part if routed is None else routed.unionByName(part)
    return routed


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where records landed in the change and post topics, per partition."""
    from streamstats.operators.records import delivery_report

    configure(spark)
    stored = None
    for table in TOPIC_TABLES.values():
        part = read_table(spark, data_dir, table).select("key", "topic", "partition", "offset", "timestamp")
        stored = part if stored is None else stored.unionByName(part)
    return delivery_report(stored)
