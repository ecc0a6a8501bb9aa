"""Change events as documents for an id-keyed index.

A value is a *document* when it is exactly one JSON object (strict parse).
Its *document id* is ``meta.id`` when that is a non-empty string, a number or
a boolean. Operators here decide what is indexed, under which id, and account
for what is skipped; the writer lives in :mod:`streamstats.sinks.index`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.operators.records import COORDINATES, distinct_copies, distinct_records
from streamstats.operators.rows import derive, keep_where
from streamstats.session import run_dir

ORDER = ["timestamp", "partition", "offset"]


def parse_documents(records: DataFrame, id_path: str = "$.meta.id", keep: list[str] | None = None) -> DataFrame:
    """Distinct records with ``is_document`` and ``doc_id`` (null without a usable id)."""
    doc = J.parse_document(F.col("value"))
    kept = dict.fromkeys([*COORDINATES, *(keep or []), "value"])
    projected = records.select(*kept, doc.alias("_doc"))
    shaped = derive(projected, [
        *COORDINATES,
        *(keep or []),
        F.col("_doc").isNotNull().alias("is_document"),
        J.document_id(F.col("_doc"), F.col("value"), id_path).alias("doc_id"),
    ])
    return distinct_copies(shaped)


def with_document_id(records: DataFrame, id_path: str = "$.meta.id") -> DataFrame:
    """Records that can become documents, with their ``doc_id``; the rest are skipped."""
    docs = parse_documents(records, id_path)
    return docs.where(F.col("doc_id").isNotNull()).select(*COORDINATES, "doc_id")


def drop_malformed(records: DataFrame) -> DataFrame:
    """Distinct records whose value is exactly one JSON object, value unchanged."""
    parsed = records.select(*COORDINATES, "value", J.parse_document(F.col("value")).alias("_doc"))
    return distinct_records(keep_where(parsed, F.col("_doc").isNotNull(), [*COORDINATES, "value"]))


def dead_letter_reason(is_document: Column, doc_id: Column) -> Column:
    """Why a record cannot be indexed, or null when it can."""
    return (
        F.when(~is_document, "value is not exactly one JSON object")
        .when(doc_id.isNull(), "document has no usable meta.id")
    )


def split_dead_letters(records: DataFrame, id_path: str = "$.meta.id") -> DataFrame:
    """Every distinct record, whole, with ``dead`` and a ``reason``; good rows have a null reason."""
    content = ["key", "value", "timestamp"]
    docs = parse_documents(records, id_path, keep=content)
    reason = dead_letter_reason(F.col("is_document"), F.col("doc_id"))
    return docs.select(*COORDINATES, *content, reason.isNotNull().alias("dead"), reason.alias("reason"))


def repeated_document_ids(records: DataFrame, id_path: str = "$.meta.id") -> DataFrame:
    """Ids carried by two or more records, with their count and time range."""
    docs = parse_documents(records, id_path, keep=["timestamp"]).where(F.col("doc_id").isNotNull())
    return (
        docs.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("records") >= 2)
    )


def count_documents(records: DataFrame, index: str = "changes", id_path: str = "$.meta.id") -> DataFrame:
    """Number of documents an id-keyed index holds after indexing these records: distinct ids."""
    ids = with_document_id(records, id_path)
    return ids.agg(F.count_distinct("doc_id").alias("count")).select(F.lit(index).alias("index"), "count")


def ingest_counts(records: DataFrame, batch_size: int = 500, id_path: str = "$.meta.id") -> DataFrame:
    """Per poll batch (a partition's offsets sharing ``offset div batch_size``):
    records received, indexed and skipped."""
    docs = parse_documents(records, id_path)
    return (
        docs.groupBy("partition", F.expr(f"offset div {int(batch_size)}").alias("batch"))
        .agg(F.count(F.lit(1)).alias("received"), F.count("doc_id").alias("indexed"))
        .withColumn("skipped", F.col("received") - F.col("indexed"))
    )


def latest_by_id(docs: DataFrame, id_col: str = "doc_id", order: list[str] | None = None) -> DataFrame:
    """One row per id: the row with the largest ``order`` tuple wins.

    A ``max`` over a struct is a partial aggregate, so a hot id is combined on
    the map side and never gathered whole into one task.
    """
    order = order or ORDER
    rest = [c for c in docs.columns if c != id_col and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return docs.groupBy(id_col).agg(winner).select(id_col, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def index_by_content_id(records: DataFrame, id_path: str = "$.meta.id") -> DataFrame:
    """Documents keyed by content id: per id, the record with the largest
    (timestamp, partition, offset) supplies the source text."""
    parsed = records.select(*COORDINATES, "timestamp", "value", J.parse_document(F.col("value")).alias("_doc"))
    projected = parsed.select(*COORDINATES, "timestamp", "value", J.document_id(F.col("_doc"), F.col("value"), id_path).alias("doc_id"))
    candidates = keep_where(projected, F.col("doc_id").isNotNull(),
                            [*COORDINATES, "timestamp", F.col("value").alias("source"), "doc_id"])
    latest = latest_by_id(candidates)
    return latest.select("doc_id", "source", "topic", "partition", "offset", "timestamp")


def coordinate_id() -> Column:
    """Document id made of the record position: ``topic+partition+offset``."""
    return F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def index_by_coordinates(records: DataFrame, index: str | None = None) -> DataFrame:
    """Documents keyed by record position: replays collapse, repeated content stays separate."""
    kept = drop_malformed(records)
    index_col = F.lit(index) if index else F.col("topic")
    return kept.select(index_col.alias("index"), coordinate_id().alias("doc_id"), F.col("value").alias("source"))


def _json_class(value: Column) -> Column:
    """Mapping class of a variant: boolean, long (64-bit integer), double (other
    numbers), string, object, array, or null for JSON null."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "BIGINT", "long")
        .when(t == "STRING", "string")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("double")
    )


def _children(path: Column, value: Column) -> Column:
    """Array of ``(path, value)`` structs for the members of an object variant."""
    members = F.map_entries(value.try_cast("map<string,variant>"))
    return F.transform(
        members, lambda e: F.struct(F.coalesce(F.concat(path, F.lit("."), e["key"]), e["key"]).alias("path"), e["value"].alias("value"))
    )


def infer_mapping(records: DataFrame) -> DataFrame:
    """Field types of an index inferred from the documents themselves.

    Fields are dot-joined paths through nested objects (arrays are leaves).
    Per path: ``type`` is the one class of its non-null values, ``double`` for
    long mixed with double, ``mixed`` for other mixes, ``null`` when only null;
    ``docs`` counts the documents holding the path.

    Documents with the same names and types count together: copies collapse on that
    shape, and only one example of each shape is opened, level by level until no object
    is left. Examples and levels are as many as there are shapes, not documents.
    """
    spark = records.sparkSession
    folder = run_dir(spark, "mapping")
    parsed = records.select(*COORDINATES, J.parse_document(F.col("value")).alias("_doc"))
    shapes = distinct_copies(
        keep_where(parsed, F.col("_doc").isNotNull(), [*COORDINATES, F.schema_of_variant("_doc").alias("shape")]))
    example = shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct(*COORDINATES)).alias("_at"))
    # Stored, so that the join below knows how small it is and leaves the records where they are.
    example.select("docs", "_at.*").write.parquet(f"{folder}/examples")
    found = records.select(*COORDINATES, "value").join(spark.read.parquet(f"{folder}/examples"), COORDINATES)
    opened = distinct_records(found).select(*COORDINATES, "docs", J.parse_document(F.col("value")).alias("value"))
    objects = opened.select(*COORDINATES, "docs", F.lit(None).cast("string").alias("path"), "value")
    depth = 0
    while True:
        level = f"{folder}/paths/level={depth}"
        _members(objects).write.parquet(level)
        objects = spark.read.parquet(level).where(F.col("value").isNotNull()).drop("cls")
        if objects.isEmpty():
            break
        depth += 1
    rows = spark.read.parquet(f"{folder}/paths")
    # A document may reach one path in two ways, {"a.b": 1, "a": {"b": 2}}, and counts once.
    flags = ["boolean", "long", "double", "string", "object", "array"]
    seen = [F.max((F.col("cls") == c).cast("int")).alias(c) for c in flags]
    by_shape = rows.groupBy(*COORDINATES, "path").agg(F.max("docs").alias("docs"), *seen)
    summary = by_shape.groupBy("path").agg(F.sum("docs").alias("docs"), *[F.max(c).alias(c) for c in flags])
    n = sum(F.coalesce(F.col(c), F.lit(0)) for c in flags)
    single = F.coalesce(*[F.when(F.col(c) == 1, F.lit(c)) for c in flags])
    typed = (
        F.when(n == 0, "null")
        .when(n == 1, single)
        .when((n == 2) & (F.col("long") == 1) & (F.col("double") == 1), "double")
        .otherwise("mixed")
    )
    return summary.select(F.col("path").alias("field"), typed.alias("type"), "docs")


def _members(objects: DataFrame) -> DataFrame:
    """One row per member of each object value: its dotted ``path``, its class
    ``cls``, and its ``value`` only when that is itself an object."""
    held = [*COORDINATES, "docs"]
    members = objects.select(*held, F.explode(_children(F.col("path"), F.col("value"))).alias("m")).select(*held, "m.*")
    classed = members.select(*held, "path", "value", _json_class(F.col("value")).alias("cls"))
    return derive(classed, [*held, "path", "cls", F.when(F.col("cls") == "object", F.col("value")).alias("value")])
