"""Captured server-sent-event feed files as unkeyed change records.

Each file body is split into lines at LF or CRLF; text after the last line
break is an unfinished line and is dropped. A line starting with ``:`` is a
comment. Otherwise the field name is the text before the first ``:`` (the
whole line if there is none) and the value follows, minus one leading space.
``data`` lines append their value to the frame's data, joined by LF; a blank
line ends a frame, which yields one record if it had data. Event names, ids
and retry hints are ignored, and a last frame without its blank line is
discarded. Bodies are cut at blank lines, so the work grows with their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators.ranking import ordered_positions, running_max
from streamstats.operators.rows import derive
from streamstats.sources.lines import read_text_files, strip_carriage_return

DEFAULT_TOPIC = "site.changes"


def frame_data(body: Column) -> Column:
    """Array of the data texts of every complete frame in an event-stream body."""
    # A line feed ahead makes a blank first line end a frame like any other.
    text = F.concat(F.lit("\n"), F.replace(body, F.lit("\r\n"), F.lit("\n")))
    frames = F.split(text, "\n\n+", -1)
    complete = F.slice(frames, 1, F.size(frames) - 1)
    return F.filter(F.transform(complete, _joined_data), lambda data: data.isNotNull())


def _joined_data(frame: Column) -> Column:
    """The values of a frame's data lines, joined by LF; null when it has none."""
    lines = F.filter(F.split(frame, "\n", -1), lambda line: (line == "data") | line.startswith("data:"))
    return F.when(F.size(lines) > 0, F.array_join(F.transform(lines, _data_value), "\n"))


def _data_value(line: Column) -> Column:
    """What a data line adds to its frame."""
    return F.substring(line, F.when(line.startswith("data: "), 7).otherwise(6), F.length(line))


def capture_records(captures: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One unkeyed record per dispatched event: ``capture_id``, ``seq`` (0-based
    within the file), ``key`` (null), ``value``, ``topic`` and ``timestamp``
    (the file's ``received_at``). Partition and offset are the archive's."""
    events = captures.select("capture_id", "received_at", F.posexplode(frame_data(F.col("body"))).alias("seq", "value"))
    return events.select(
        "capture_id",
        F.col("seq").cast("int").alias("seq"),
        F.lit(None).cast("string").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.col("received_at").alias("timestamp"),
    )


def capture_file_records(spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records of captured feed files on disk, as :func:`capture_records` gives them.
    ``capture_id`` is a stable hash of the file's path, ``timestamp`` its modification time.

    A file may be larger than one task can hold: it is read in blocks, and a frame is put
    together from its lines wherever a block ends. A carriage return at the very end of a
    file counts as a whole line break.
    """
    lines = read_text_files(spark, path).select("path", "modified_at", "line_no", strip_carriage_return(F.col("value")).alias("value"))
    is_data = (F.col("value") == "data") | F.col("value").startswith("data:")
    marks = derive(lines, ["path", "modified_at", "line_no", "value", is_data.alias("_data")]).filter("_data OR value = ''")
    # The blank lines up to a line number its frame; one that no later blank line ends is unfinished.
    framed = running_max(marks, ["path"], "line_no", {}, sums={"frame": (~F.col("_data")).cast("long")}).select(
        "path", "modified_at", "frame", F.when(F.col("_data"), F.struct("line_no", _data_value(F.col("value")).alias("text"))).alias("line"))
    ends = framed.filter("line IS NULL").groupBy("path").agg(F.max("frame").alias("_frames"))
    events = framed.filter("line IS NOT NULL").groupBy("path", "modified_at", "frame").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    whole = events.join(ends, "path").filter("frame < _frames").select(
        "path", "modified_at", "frame", F.array_join(F.col("lines.text"), "\n").alias("value"))
    return ordered_positions(whole, ["path"], ["frame"], "seq").select(
        F.xxhash64("path").alias("capture_id"), F.col("seq").cast("int").alias("seq"), F.lit(None).cast("string").alias("key"),
        "value", F.lit(topic).alias("topic"), F.col("modified_at").alias("timestamp"))
