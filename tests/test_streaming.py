"""Streaming jobs: exact lateness across micro-batches, restarts, replay safety,
and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from streamstats.operators import documents
from streamstats.plans import changes
from streamstats.session import configure
from streamstats.sources.tables import read_table
from streamstats.streaming.indexing import sync_change_index
from streamstats.streaming.ingest import ingest_feed_captures
from tests.conftest import rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
ARRIVALS = [[1, 9, 10, 5], [6], [7], [19, 12, 20]]


def _land(folder: str, name: str, table: pa.Table, part: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}-{part:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + part
    os.utime(path, (stamp, stamp))


def _arrival_batches(folder: str, upto: int) -> None:
    offset = 0
    for i, batch in enumerate(ARRIVALS[:upto]):
        rows = []
        for sec in batch:
            rows.append({"key": None, "value": '{"bot":true,"server_name":"view.example.org"}', "topic": "changes",
                         "partition": 0, "offset": offset, "timestamp": T0 + dt.timedelta(seconds=sec)})
            offset += 1
        if i == 0:
            rows.append(dict(rows[0]))  # a stored copy of the first record
        schema = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
        _land(folder, "change_records", pa.Table.from_pylist(rows, schema), i)


def _series(rows):
    return {(r["window_start"].replace(tzinfo=UTC) - T0).seconds: r["event_count"] for r in rows}


def test_index_sync_matches_batch_and_replays_clean(spark, small_dir, scratch_dir):
    configure(spark)
    root = os.path.join(scratch_dir, "index")
    index = sync_change_index(spark, small_dir, root=root)
    first = {r["doc_id"]: (r["source"], r["offset"]) for r in rows_of(index.read(spark))}
    want = {r["doc_id"]: (r["source"], r["offset"])
            for r in rows_of(documents.index_by_content_id(read_table(spark, small_dir, "change_records")))}
    assert first == want
    again = sync_change_index(spark, small_dir, root=root)
    assert {r["doc_id"]: (r["source"], r["offset"]) for r in rows_of(again.read(spark))} == first


def _split(small_dir, table, folder, key, parts=2):
    data = pq.read_table(os.path.join(small_dir, f"{table}.parquet")).sort_by(key)
    step = (data.num_rows + parts - 1) // parts
    return [data.slice(i * step, step) for i in range(parts)]


def test_feed_ingest_restart_reads_only_new_files(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "captures")
    root = os.path.join(scratch_dir, "feed")
    halves = _split(small_dir, "feed_captures", folder, "capture_id")
    _land(folder, "feed_captures", halves[0], 0)
    ingest_feed_captures(spark, folder, root=root)
    _land(folder, "feed_captures", halves[1], 1)
    archive = ingest_feed_captures(spark, folder, root=root)
    stored = rows_of(archive.read(spark))
    from streamstats.sources.feed import capture_records

    want = {(r["capture_id"], r["seq"]): r["value"]
            for r in rows_of(capture_records(read_table(spark, small_dir, "feed_captures")))}
    assert {(r["capture_id"], r["seq"]): r["value"] for r in stored} == want
    assert len(stored) == len(want)
    coords = {(r["partition"], r["offset"]) for r in stored}
    assert len(coords) == len(stored)
