"""Feed and line sources, and the replay-safe sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from streamstats.session import configure
from streamstats.sinks.index import DocumentIndex
from streamstats.sources.feed import capture_records, frame_data
from streamstats.sources.lines import json_lines, line_records
from tests.conftest import read_rows, rows_of

UTC = dt.timezone.utc


def _frames(spark, body):
    return spark.createDataFrame([(body,)], "body string").select(frame_data(F.col("body"))).collect()[0][0]


def test_event_stream_frames(spark):
    body = ':ok\n\nevent: message\nid: 1\ndata: {"a":1}\n\n: ping\n\nid: 2\ndata: {"a":\ndata: 2}\n\n'
    assert _frames(spark, body) == ['{"a":1}', '{"a":\n2}']
    assert _frames(spark, "data:x\r\n\r\ndata:  y\n\nevent: other\n\ndata\n\n") == ["x", " y", ""]
    assert _frames(spark, "data: complete\n\ndata: cut off") == ["complete"]
    assert _frames(spark, "data: no blank line\n") == []
    assert _frames(spark, "retry: 5\nid: 9\n\n") == []


def _parse_frames(body):
    out, data, has = [], None, False
    lines = body.replace("\r\n", "\n").split("\n")[:-1]
    for line in lines:
        if line == "":
            if has:
                out.append(data)
            data, has = None, False
        elif line.startswith(":"):
            continue
        else:
            name, _, value = line.partition(":")
            value = value[1:] if value.startswith(" ") else value
            if name == "data":
                data = value if not has else data + "\n" + value
                has = True
    return out


def test_capture_records_match_direct_parse(spark, odd_dir):
    configure(spark)
    captures = spark.read.parquet(os.path.join(odd_dir, "feed_captures.parquet"))
    got = {(r["capture_id"], r["seq"]): r["value"] for r in rows_of(capture_records(captures))}
    want = {}
    for c in read_rows(odd_dir, "feed_captures"):
        for i, v in enumerate(_parse_frames(c["body"])):
            want[(c["capture_id"], i)] = v
    assert got == want


def test_line_messages(spark):
    lines = [("f", 1, "plain", None), ("f", 2, "", None), ("f", 3, "  padded \r", None), ("f", 4, 'quote " and \\', None),
             ("f", 5, "crlf twice\r\r", None), ("f", 6, "ünïcode ✓", None)]
    df = spark.createDataFrame(lines, "path string, line_no long, value string, modified_at timestamp")
    encoded = {r["line_no"]: json.loads(r["value"]) for r in rows_of(json_lines(df))}
    assert encoded == {1: "plain", 2: "", 3: "  padded ", 4: 'quote " and \\', 5: "crlf twice\r", 6: "ünïcode ✓"}
    wrapped = {r["line_no"]: json.loads(r["value"]) for r in rows_of(line_records(df))}
    assert all(v["schema"] == {"type": "string", "optional": False} for v in wrapped.values())
    assert {k: v["payload"] for k, v in wrapped.items()} == encoded


def test_index_upserts_are_replay_safe(spark, scratch_dir):
    t0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
    schema = "doc_id string, source string, timestamp timestamp, partition int, offset long"
    first = spark.createDataFrame([("a", "a1", t0, 0, 1), ("b", "b1", t0, 0, 2)], schema)
    second = spark.createDataFrame([("a", "a2", t0 + dt.timedelta(seconds=1), 1, 0), ("a", "a0", t0, 0, 0)], schema)
    index = DocumentIndex(scratch_dir, "docs", ["timestamp", "partition", "offset"])
    assert index.upsert(first, 0)
    assert index.upsert(second, 1)
    assert not index.upsert(first, 0)
    assert not index.upsert(second, 1)
    assert {r["doc_id"]: r["source"] for r in rows_of(index.read(spark))} == {"a": "a2", "b": "b1"}


def test_text_and_capture_files_from_disk(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("first\n\n  third \r\nlast")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("only line\n")
    from streamstats.sources.lines import read_text_files

    lines = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in rows_of(read_text_files(spark, folder))}
    assert lines == {("a.txt", 1): "first", ("a.txt", 2): "", ("a.txt", 3): "  third \r", ("a.txt", 4): "last",
                     ("b.txt", 1): "only line"}
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    with open(os.path.join(feed, "capture-1.txt"), "w", encoding="utf-8", newline="") as f:
        f.write('event: message\ndata: {"a":1}\n\ndata: {"b":\n')
    from streamstats.sources.feed import capture_file_records

    records = rows_of(capture_file_records(spark, feed))
    assert [r["value"] for r in records] == ['{"a":1}']


def test_map_values_and_select_key(spark):
    from streamstats.operators.records import map_values, select_key

    df = spark.createDataFrame([("k", '{"server_name":"a.example"}')], "key string, value string")
    from streamstats.functions import json as J

    mapped = map_values(df, lambda k, v: F.upper(v))
    keyed = select_key(df, lambda k, v: J.website(v))
    assert mapped.collect()[0]["value"] == '{"SERVER_NAME":"A.EXAMPLE"}'
    assert keyed.collect()[0]["key"] == "a.example"


def test_index_compaction_keeps_the_same_documents(spark, scratch_dir):
    t0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
    schema = "doc_id string, source string, timestamp timestamp, partition int, offset long"
    merged = DocumentIndex(scratch_dir, "merged", ["timestamp", "partition", "offset"], compact_every=1000)
    compacted = DocumentIndex(scratch_dir, "compacted", ["timestamp", "partition", "offset"], compact_every=2)
    for batch in range(5):
        rows = [(f"d{(batch * 3 + i) % 7}", f"s{batch}-{i}", t0 + dt.timedelta(seconds=batch), 0, batch * 10 + i)
                for i in range(4)]
        df = spark.createDataFrame(rows, schema)
        assert merged.upsert(df, batch) and compacted.upsert(df, batch)
        assert not compacted.upsert(df, batch)
    a = {r["doc_id"]: r["source"] for r in rows_of(merged.read(spark))}
    b = {r["doc_id"]: r["source"] for r in rows_of(compacted.read(spark))}
    assert a == b and len(a) == 7


def test_first_index_batch_is_read_without_another_grouping(spark, scratch_dir):
    t0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
    schema = "doc_id string, source string, timestamp timestamp, partition int, offset long"
    index = DocumentIndex(scratch_dir, "docs", ["timestamp", "partition", "offset"])
    rows = [("a", "a1", t0, 0, 1), ("a", "a2", t0, 0, 2), ("a", "a2", t0, 0, 2), (None, None, t0, 0, 3), (None, "n", t0, 0, 4), ("", "e", None, 0, 5)]
    index.upsert(spark.createDataFrame(rows, schema), 0)
    want = {"a": "a2", None: "n", "": "e"}
    assert {r["doc_id"]: r["source"] for r in rows_of(index.read(spark))} == want and index.read(spark).count() == 3
    assert "Aggregate" not in index.read(spark)._jdf.queryExecution().optimizedPlan().toString()
    index.upsert(spark.createDataFrame([("a", "old", t0, 0, 0), ("b", "b1", t0, 0, 6)], schema), 1)
    assert {r["doc_id"]: r["source"] for r in rows_of(index.read(spark))} == want | {"b": "b1"}


def test_index_crash_between_write_and_publish_replays_cleanly(spark, scratch_dir):
    t0 = dt.datetime(2026, 5, 4, tzinfo=UTC)
    schema = "doc_id string, source string, timestamp timestamp, partition int, offset long"
    index = DocumentIndex(scratch_dir, "docs", ["timestamp", "partition", "offset"])
    index.upsert(spark.createDataFrame([("a", "a1", t0, 0, 1)], schema), 0)
    second = spark.createDataFrame([("a", "a2", t0 + dt.timedelta(seconds=1), 0, 2), ("b", "b1", t0, 0, 3)], schema)
    original = index._publish

    def crash(*_):
        raise RuntimeError("simulated crash before publishing")

    index._publish = crash
    try:
        index.upsert(second, 1)
    except RuntimeError:
        pass
    index._publish = original
    assert {r["doc_id"]: r["source"] for r in rows_of(index.read(spark))} == {"a": "a1"}
    assert index.upsert(second, 1)
    assert {r["doc_id"]: r["source"] for r in rows_of(index.read(spark))} == {"a": "a2", "b": "b1"}
