"""Jobs that resume, evolve or publish: positions, cursors, added columns, keyed messages."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.operators.documents import infer_mapping
from streamstats.plans import changes, issues
from streamstats.session import configure
from streamstats.sources.feed import frame_data
from streamstats.sources.tables import RECORD_SCHEMA, read_table
from streamstats.streaming.indexing import GroupIndexer
from tests import brute_force as B
from tests.conftest import read_rows, rows_of

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def _records(spark, values, topic="site.changes"):
    configure(spark)
    rows = [(None, value, topic, 0, i, NOON) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_numbers_keep_their_spelling(spark):
    texts = ["1.0", "1.50", "1E400", "-0", "-0.0", "1e2", "12345678901234567890.10", "7"]
    values = [f'{{"title":"a: 3.0, \\"b\\" 1.0","server_name": {t} ,"meta":{{"n":[2.0],"id":{t}}}}}' for t in texts]
    got = _records(spark, values).select(
        J.website(F.col("value")), J.document_id(J.parse_document(F.col("value")), F.col("value"))).collect()
    assert [tuple(r) for r in got] == [(t, t) for t in texts]


def test_mapping_paths_that_collide(spark):
    values = ['{"a.b":1,"a":{"b":2}}', '{"a":{"b":2.5}}', '{"":{"x":null}}', '{"a":{}}']
    got = {r["field"]: (r["type"], r["docs"]) for r in rows_of(infer_mapping(_records(spark, values)))}
    assert got == {"a.b": ("double", 2), "a": ("object", 3), "": ("object", 1), ".x": ("null", 1)}


def test_mapping_of_no_documents(spark):
    assert rows_of(infer_mapping(_records(spark, ["[]", None, "{"]))) == []


def test_frames_of_a_long_body(spark):
    body = "\n\r\n" + "".join(f"id: {i}\r\ndata: {i}\ndata\ndata:  x\n\n\n" for i in range(20_000)) + "data: unfinished\n"
    frames = spark.createDataFrame([(body,), ("",), (None,)], "body string").select(frame_data(F.col("body"))).collect()
    assert frames[0][0] == [f"{i}\n\n x" for i in range(20_000)]
    assert not frames[1][0] and not frames[2][0]


def _starts(folder, group, topic):
    stored = collections.defaultdict(set)
    for r in read_rows(folder, "change_records"):
        stored[r["partition"]].add(r["offset"])
    latest = {}
    for c in read_rows(folder, "offset_commits"):
        if c["group_id"] == group and c["topic"] == topic:
            latest[c["partition"]] = max(latest.get(c["partition"], ()), (c["committed_at"], c["committed_offset"]))
    out = {}
    for partition, offsets in stored.items():
        position = latest.get(partition, (None, -1))[1]
        out[partition] = position if min(offsets) <= position <= max(offsets) + 1 else min(offsets)
    return out, stored


@pytest.mark.parametrize("group", ["index-writer", "a group without commits"])
def test_indexer_resumes_at_committed_positions(spark, small_dir, scratch_dir, group):
    configure(spark)
    starts, stored = _starts(small_dir, group, "site.changes")
    records, commits = (read_table(spark, small_dir, t) for t in ("change_records", "offset_commits"))
    indexer = GroupIndexer(scratch_dir, group, "site.changes")
    first = {r["partition"]: r for r in rows_of(indexer.run(records, commits))}
    unread = [r for r in B.distinct_records(read_rows(small_dir, "change_records")) if r["offset"] >= starts[r["partition"]]]
    ids = {(r["partition"], r["offset"]): B.document_id(r["value"]) for r in unread}
    usable = {place: i for place, i in ids.items() if i is not B.INVALID and i is not None}
    for partition, start in starts.items():
        row = first[partition]
        assert (row["start_offset"], row["next_offset"]) == (start, max(stored[partition]) + 1)
        assert row["received"] == sum(p == partition for p, _ in ids)
        assert row["indexed"] == sum(p == partition for p, _ in usable)
    assert {r["doc_id"] for r in rows_of(indexer.index.read(spark))} == set(usable.values())
    again = rows_of(indexer.run(records, commits))
    assert all(r["received"] == 0 and r["start_offset"] == r["next_offset"] for r in again) and len(again) == len(first)


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_second_issue_load_delivers_only_new_versions(spark, request, table):
    folder = request.getfixturevalue(table)
    boundary = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)
    since = B.iso_millis("2025-05-05T00:00:00Z")
    loads = (set(), set())
    for page, _, issue in B.page_elements(read_rows(folder, "issue_pages")):
        if B.valid_issue(issue):
            fetched = page["fetched_at"] if page["fetched_at"].tzinfo else page["fetched_at"].replace(tzinfo=dt.timezone.utc)
            loads[fetched >= boundary].add((page["owner"], page["repository"], int(issue["number"]), B.iso_millis(issue["updated_at"])))
    first = {v for v in loads[0] if v[3] >= since}
    cursor = collections.defaultdict(lambda: since)
    for owner, repository, _, updated in first:
        cursor[owner, repository] = max(cursor[owner, repository], updated)
    want = {(*v, cursor[v[:2]]) for v in loads[1] if v[3] >= cursor[v[:2]]} - {(*v, cursor[v[:2]]) for v in first}
    got = issues.issue_source_resume(spark, folder).select(
        "owner", "repository", "number", F.unix_millis("updated_at"), F.unix_millis("resumed_from")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
