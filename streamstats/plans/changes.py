"""Jobs over the change topic (``change_records``): labels, site and series
counts, their wire messages, lateness, and the document view of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators import changes, documents, lateness, messages, records
from streamstats.session import configure, run_dir
from streamstats.sinks.index import DocumentIndex
from streamstats.sinks.record_table import RecordTable
from streamstats.sinks.outputs import read_outputs, write_split
from streamstats.sources.tables import read_table

TABLE = "change_records"


def _changes(spark: SparkSession, data_dir: str, parse_heavy: bool = True) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, TABLE, parse_heavy)


def bot_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every change record bot, non-bot or parse-error."""
    return changes.classify_bot(_changes(spark, data_dir))


def bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per bot label over the whole topic."""
    return changes.bot_counts(_changes(spark, data_dir))


def site_minute_counts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Records per site per one-minute window, late records kept."""
    return changes.site_counts(_changes(spark, data_dir), seconds)


def ten_second_counts(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """All records per ten-second window, malformed ones included, late records kept."""
    return changes.event_counts(_changes(spark, data_dir, parse_heavy=False), seconds)


def bot_counts_by_site_minute(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Records per site, minute and bot label."""
    return changes.bot_counts_by_site(_changes(spark, data_dir), seconds)


def top_sites_per_hour(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten busiest sites in each hour."""
    return changes.top_sites_per_hour(_changes(spark, data_dir), top)


def site_count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each site's per-minute counts."""
    return changes.site_count_quantiles(_changes(spark, data_dir))


def distinct_sites_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sites per hour."""
    return changes.distinct_sites_per_hour(_changes(spark, data_dir))


def count_changelog(spark: SparkSession, data_dir: str, batch: str = "1 hour") -> DataFrame:
    """Running total per bot label after every hourly batch."""
    return changes.count_changelog(_changes(spark, data_dir), batch)


def bot_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot label totals as keyed JSON messages."""
    return messages.encode_bot_counts(changes.bot_counts(_changes(spark, data_dir)))


def site_count_messages(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Per-site minute counts as binary-keyed messages (key shown as hex)."""
    counts = changes.site_counts(_changes(spark, data_dir), seconds)
    return messages.hex_keys(messages.encode_site_counts(counts))


def series_messages(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Ten-second event counts as time-series messages (key shown as hex)."""
    counts = changes.event_counts(_changes(spark, data_dir, parse_heavy=False), seconds)
    return messages.hex_keys(messages.encode_event_counts(counts, seconds))


def window_key_decode(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Windowed site keys built from the topic, decoded back into site and window."""
    counts = changes.site_counts(_changes(spark, data_dir), seconds)
    keys = messages.encode_site_counts(counts).select("key")
    return messages.decode_window_keys(keys, seconds)


def exact_late_drop(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Records whose window was still open when they arrived, by partition arrival order."""
    kept = lateness.drop_late(_changes(spark, data_dir, parse_heavy=False).select("topic", "partition", "offset", "timestamp"), seconds)
    return kept.select("topic", "partition", "offset", "timestamp", "window_start")


def late_records(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Records a zero-grace one-minute count would drop, with the stream time that closed their window."""
    return lateness.late_records(_changes(spark, data_dir, parse_heavy=False), seconds)


def late_share_by_partition_hour(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Per topic partition and hour: records, records a zero-grace window count
    would drop, and the late share."""
    return lateness.late_share(_changes(spark, data_dir, parse_heavy=False), seconds)


def change_replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once copy of the change topic: one row per position."""
    return records.distinct_records(_changes(spark, data_dir, parse_heavy=False))


def record_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored record's key, value, partition and offset."""
    return records.list_records(_changes(spark, data_dir, parse_heavy=False))


def document_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content id of every record that can become a document."""
    return documents.with_document_id(_changes(spark, data_dir))


def malformed_document_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is exactly one JSON object."""
    return documents.drop_malformed(_changes(spark, data_dir))


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record marked good or dead, with the reason for dead letters. Good
    records go to a main output and dead letters to a side output; the result
    is both outputs read back."""
    split = documents.split_dead_letters(_changes(spark, data_dir))
    folder = write_split(split, F.col("dead"), run_dir(spark, "dead_letter_split"))
    return read_outputs(spark, folder).select("topic", "partition", "offset", "dead", "reason")


def repeated_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content ids carried by more than one record."""
    return documents.repeated_document_ids(_changes(spark, data_dir))


def index_document_counts(spark: SparkSession, data_dir: str, index: str = "changes") -> DataFrame:
    """Documents in the change index after indexing by content id."""
    return documents.count_documents(_changes(spark, data_dir), index)


def ingest_batch_accounting(spark: SparkSession, data_dir: str, batch_size: int = 500) -> DataFrame:
    """Records received, indexed and skipped per poll batch."""
    return documents.ingest_counts(_changes(spark, data_dir), batch_size)


def change_index_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change documents keyed by record position, written into an index that is
    created when absent; loading the same topic again leaves it unchanged."""
    docs = documents.index_by_coordinates(_changes(spark, data_dir)).withColumn("_order", F.lit(0))
    index = DocumentIndex(run_dir(spark, "change_index_by_coordinates"), "site.changes", ["_order"])
    index.upsert(docs, 0)
    return index.read(spark).select("index", "doc_id", "source")


def mapping_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field types of the change index, inferred from its documents."""
    return documents.infer_mapping(_changes(spark, data_dir))



def change_index_dead_letters(spark: SparkSession, data_dir: str, batch_size: int = 500) -> DataFrame:
    """The records that the content-id indexer skips, whole, with their batch and a reason."""
    dead = documents.split_dead_letters(_changes(spark, data_dir)).where("dead")
    batch = F.floor(F.col("offset") / batch_size).cast("long").alias("batch")
    return dead.select("topic", "partition", "offset", batch, "timestamp", "key", "value", "reason")


def editor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How long users work without a longer pause, on how many sites, and how much they add."""
    return changes.editor_sessions(_changes(spark, data_dir), gap_minutes)


def site_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's hourly changes against its previous 24 hours, to notice surges and silence."""
    return changes.hourly_anomalies(_changes(spark, data_dir))


def change_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topic loaded into a table of typed events; other values are set aside with a reason."""
    root = run_dir(spark, "change_event_table")
    events, other = RecordTable(f"{root}/events"), RecordTable(f"{root}/set_aside")
    typed = changes.typed_events(_changes(spark, data_dir))
    rows = typed.where("reason IS NULL").drop("reason", "value")
    events.append(rows, 0)
    other.append(typed.where("reason IS NOT NULL").select("topic", "partition", "offset", "reason", "value"), 0)
    return events.read(spark, rows.schema.fields[3:])
