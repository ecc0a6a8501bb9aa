"""Change-event statistics: labels, sites and tumbling-window counts.

Each operator narrows a record frame to the few columns it needs (derived from
one lenient parse of ``value``) before collapsing stored copies, so the shuffle
for de-duplication carries small rows rather than whole payloads. Counts are
partial aggregates: a hot site or the single constant group of the ten-second
series is combined map-side before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.functions.times import hour_start, window_start
from streamstats.operators.records import COORDINATES, distinct_copies
from streamstats.operators.rows import derive

SERIES_GROUP = "key-to-group"


def classify_bot(records: DataFrame) -> DataFrame:
    """One row per record with its ``category``: ``bot``, ``non-bot`` or ``parse-error``."""
    parsed = records.select(*COORDINATES, J.parse_lenient(F.col("value")).alias("_json"))
    return distinct_copies(derive(parsed, [*COORDINATES, J.bot_label_of(F.col("_json")).alias("category")]))


def key_by_site(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per record keyed by ``website`` (``server_name`` as text), with its timestamp."""
    keep = [*COORDINATES, "timestamp", *(extra or [])]
    parsed = records.select(*keep, "value", J.parse_lenient(F.col("value")).alias("_json"))
    return distinct_copies(derive(parsed, [*keep, J.website_of(F.col("_json"), F.col("value")).alias("website")]))


def bot_counts(records: DataFrame) -> DataFrame:
    """All-time count of records per bot label."""
    return classify_bot(records).groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def site_counts(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Records per site per epoch-aligned window, late records included."""
    sited = key_by_site(records)
    return (
        sited.groupBy(window_start(F.col("timestamp"), seconds).alias("window_start"), "website")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("window_end"),
            "website",
            "count",
        )
    )


def event_counts(records: DataFrame, seconds: int = 10) -> DataFrame:
    """All records, malformed and null ones included, per epoch-aligned window."""
    windowed = distinct_copies(records.select(*COORDINATES, window_start(F.col("timestamp"), seconds).alias("window_start")))
    return (
        windowed.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("window_end"),
            "event_count",
        )
    )


def bot_counts_by_site(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Records per window, site and bot label: how much of each site's traffic is automated."""
    parsed = records.select(*COORDINATES, "timestamp", "value", J.parse_lenient(F.col("value")).alias("_json"))
    labelled = distinct_copies(
        derive(parsed, [
            *COORDINATES,
            window_start(F.col("timestamp"), seconds).alias("window_start"),
            J.website_of(F.col("_json"), F.col("value")).alias("website"),
            J.bot_label_of(F.col("_json")).alias("category"),
        ])
    )
    return labelled.groupBy("window_start", "website", "category").agg(F.count(F.lit(1)).alias("count"))


def top_sites_per_hour(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest sites per UTC hour, ranked by count then site name.

    The ranking window runs over the per-(hour, site) counts, which are at
    most hours x sites rows, never over raw records.
    """
    sited = key_by_site(records).where(F.col("website") != "parse-error")
    counts = sited.groupBy(hour_start(F.col("timestamp")).alias("hour_start"), "website").agg(
        F.count(F.lit(1)).alias("count")
    )
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("count"), F.col("website").cast("binary")))
    return counts.select("hour_start", rank.alias("rank"), "website", "count").where(F.col("rank") <= top)


def site_count_quantiles(records: DataFrame, seconds: int = 60, accuracy: int = 10_000) -> DataFrame:
    """Per site: number of active windows, and approximate median and 95th
    percentile of its per-window counts (relative rank error about 1/accuracy)."""
    per_window = site_counts(records, seconds)
    return per_window.groupBy("website").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.percentile_approx("count", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("count", 0.95, accuracy).cast("long").alias("p95"),
    )


def distinct_sites_per_hour(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct sites per UTC hour (HyperLogLog++, relative error ``rsd``).

    An hour whose records name no site counts 0."""
    site = F.when(F.col("website") != "parse-error", F.col("website"))
    return key_by_site(records).groupBy(hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.approx_count_distinct(site, rsd).alias("sites")
    )


def count_changelog(records: DataFrame, batch: str = "1 hour") -> DataFrame:
    """Running total per bot label after each batch of record time.

    Batches are the clock intervals of ``batch`` on the record timestamp. The
    running sum runs over per-(batch, label) counts, a table of batches x 3 rows.
    """
    parsed = records.select(*COORDINATES, "timestamp", J.parse_lenient(F.col("value")).alias("_json"))
    labelled = distinct_copies(derive(parsed, [*COORDINATES, "timestamp", J.bot_label_of(F.col("_json")).alias("category")]))
    per_batch = labelled.groupBy(F.window("timestamp", batch).start.alias("batch_start"), "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("category").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("batch_start", "category", F.sum("n").over(running).alias("total"))


def typed_events(records: DataFrame) -> DataFrame:
    """Change records as typed columns, stored copies included, and why a value is no event (``reason``).

    An event is exactly one JSON object. A field that is absent, of another JSON type or too wide
    for its column is null, also an ``event_time`` outside the years 1 to 9999."""
    parsed = records.select(*COORDINATES, F.col("timestamp").alias("sent_at"), "value", J.parse_document(F.col("value")).alias("_doc"))
    doc, text = F.col("_doc"), F.col("value")

    def typed(path: str, kind: str, spark_type: str):
        return F.when(J.is_kind(J.field(doc, path), kind), F.try_variant_get(doc, path, spark_type))

    seconds = typed("$.timestamp", "integer", "long")
    label = J.bot_label_of(doc)
    columns = {
        "event_id": J.document_id(doc, text),
        "event_time": F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds)),
        "type": typed("$.type", "string", "string"),
        "namespace": typed("$.namespace", "integer", "int"),
        "site": F.when(J.field(doc, "$.server_name").isNotNull(), J.website_of(doc, text)),
        "title": typed("$.title", "string", "string"),
        "comment": typed("$.comment", "string", "string"),
        "user": typed("$.user", "string", "string"),
        "bot": F.when(label != "parse-error", label == "bot"),
        "minor": typed("$.minor", "boolean", "boolean"),
        "log_type": typed("$.log_type", "string", "string"),
        "length_old": typed("$.length.old", "integer", "long"),
        "length_new": typed("$.length.new", "integer", "long"),
        "revision_old": typed("$.revision.old", "integer", "long"),
        "revision_new": typed("$.revision.new", "integer", "long"),
    }
    reason = F.when(text.isNull(), "value is null").when(doc.isNull(), "value is not one JSON object")
    return derive(parsed, [*COORDINATES, "sent_at", *[c.alias(name) for name, c in columns.items()],
                           reason.alias("reason"), F.when(doc.isNull(), text).alias("value")])


def hourly_anomalies(records: DataFrame, hours: int = 24) -> DataFrame:
    """Each site's records per hour against its own ``hours`` before, silent hours included.

    ``score`` is the distance from their mean in standard deviations, null where the counts
    before are all equal. Each hourly count is added to the hours that it bears on, so a site
    needs no ordered window, and a quiet one gives rows only while it has a past."""
    hourly = key_by_site(records).groupBy("website", hour_start(F.col("timestamp")).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("_ahead")
    at = F.timestamp_seconds(F.unix_seconds("_hour") + F.col("_ahead") * 3600)
    now, n = F.col("_ahead") == 0, F.col("_n").cast("decimal(12,0)")
    sums = hourly.select("website", "_hour", "_n", ahead).groupBy("website", at.alias("hour_start")).agg(
        F.sum(F.when(now, F.col("_n")).otherwise(0)).alias("count"), F.sum(F.when(now, 0).otherwise(n)).alias("_sum"),
        F.sum(F.when(now, 0).otherwise(n * n)).alias("_squares"))
    first = records.select(F.unix_seconds(hour_start(F.min("timestamp")))).scalar()
    last = records.select(hour_start(F.max("timestamp"))).scalar()
    spread = F.col("_squares") * hours - F.col("_sum") * F.col("_sum")
    score = F.when(spread > 0, (F.col("count") * hours - F.col("_sum")).cast("double") / F.sqrt(spread))
    return sums.where((F.col("hour_start") >= F.timestamp_seconds(first + hours * 3600)) & (F.col("hour_start") <= last)).select(
        "hour_start", "website", "count", (F.col("_sum").cast("double") / hours).alias("usual"), score.alias("score"))


def editor_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's changes grouped into sessions: a record more than the gap after the
    user's previous one starts a new session. ``sites`` counts distinct site names and
    ``growth`` adds up the characters that the changes added, null beyond 64 bits.

    Records of one user in the same stretch of time no longer than the gap always share a
    session, so they are combined first. What is put in order is one row per user, stretch
    and site, however many records a busy user has."""
    parsed = records.select("topic", "partition", "offset", "timestamp", J.parse_document(F.col("value")).alias("_doc"))
    doc = F.col("_doc")

    def typed(path: str, name: str, kind: str):
        return F.when(J.is_kind(J.field(doc, path), kind), F.try_variant_get(doc, path, "long" if kind == "integer" else "string")).alias(name)

    fields = [typed("$.user", "user", "string"), typed("$.server_name", "site", "string"),
              typed("$.length.new", "new", "integer"), typed("$.length.old", "old", "integer")]
    edits = distinct_copies(derive(parsed, ["topic", "partition", "offset", "timestamp", *fields])).where("user != ''")
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("timestamp")
    stretches = edits.groupBy("user", (at - F.pmod(at, F.lit(max(gap, 1)))).alias("_stretch"), "site").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("new").cast("decimal(20,0)") - F.col("old")).alias("_growth"))
    per_user = Window.partitionBy("user").orderBy("_stretch")
    begun = F.min("_first").over(per_user.rangeBetween(0, 0))
    before = F.max("_last").over(per_user.rangeBetween(Window.unboundedPreceding, -1))
    opened = stretches.withColumn("_opened", F.when(before.isNull() | (begun - before > gap), begun))
    return opened.withColumn("_session", F.max("_opened").over(per_user)).groupBy("user", "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("started_at"), F.timestamp_micros(F.max("_last")).alias("ended_at"),
        F.sum("_n").alias("changes"), F.count_distinct("site").alias("sites"),
        F.coalesce(F.sum("_growth"), F.lit(0)).try_cast("long").alias("growth"),
    ).drop("_session")
