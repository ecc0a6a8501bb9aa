"""Delivery to a document store: what it refuses, busy answers, replays and the wire format."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark import SparkContext

from streamstats.session import configure
from streamstats.sinks.document_store import Answer, HttpStore, Item, StoreIndex
from streamstats.sources.tables import RECORD_SCHEMA
from streamstats.streaming.indexing import index_batch

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SCHEMA = "doc_id string, source string, topic string, partition int, offset long, timestamp timestamp"


class LoggingStore:
    """Made up for the test: logs every request as a file and is too busy for each item at first."""

    def __init__(self, folder: str):
        self.folder = folder

    def create(self, index: str) -> None:
        os.makedirs(os.path.join(self.folder, index), exist_ok=True)

    def bulk(self, index: str, items: list[Item]) -> list[Answer]:
        seen = {json.dumps(i) for request in self.requests(index) for i in request}
        with open(os.path.join(self.folder, index, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            json.dump(items, f)
        return [Answer(429, "busy") if json.dumps(i) not in seen and i.order[2] % 2 else
                Answer(400, "bad field") if "bad" in i.source else Answer(201) for i in items]

    def requests(self, index: str) -> list[list]:
        folder = os.path.join(self.folder, index)
        return [json.load(open(os.path.join(folder, name), encoding="utf-8")) for name in os.listdir(folder)]


def _docs(spark, n=7):
    rows = [(f"d{i % 3}", '{"v":"bad"}' if i == 4 else f'{{"v":{i}}}', "t", 0, i, T0 + dt.timedelta(seconds=i)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_refused_documents_are_kept_and_replays_send_equal_items(spark, scratch_dir):
    store = LoggingStore(os.path.join(scratch_dir, "store"))
    index = StoreIndex(store, "changes", os.path.join(scratch_dir, "refused"), request_items=2, wait_seconds=0)
    index.upsert(_docs(spark), 0)
    sent = {json.dumps(i) for request in store.requests("changes") for i in request}
    assert len(sent) == 7 and all(len(request) <= 2 for request in store.requests("changes"))
    index.upsert(_docs(spark), 0)
    index.upsert(_docs(spark), 1)
    assert {json.dumps(i) for request in store.requests("changes") for i in request} == sent
    assert [(r.doc_id, r.offset, r.status, r.reason) for r in index.refused(spark).collect()] == [("d1", 4, 400, "bad field")]


def test_empty_batches_refuse_nothing(spark, scratch_dir):
    index = StoreIndex(LoggingStore(os.path.join(scratch_dir, "store")), "changes", os.path.join(scratch_dir, "refused"))
    index.upsert(_docs(spark, 1).limit(0), 0)
    assert index.refused(spark).count() == 0


class WatchfulStore(LoggingStore):
    """Made up for the test: notes how many data sets the session holds when a delivery begins."""

    def create(self, index: str) -> None:
        super().create(index)
        with open(f"{self.folder}/held", "w", encoding="utf-8") as f:
            f.write(str(SparkContext._active_spark_context._jsc.getPersistentRDDs().size()))


def test_batches_are_delivered_in_one_pass(spark, scratch_dir):
    configure(spark)
    values = ['{"meta": {"id": "a"}}', '{"meta": {"id": "a"}, "v": "bad"}', None, "", "[]", '{"meta": {"id": ""}}', '{"meta": {}}', '{"meta": {"id": 7}}']
    rows = [(None, v, "t", 0, 2 * i, T0) for i, v in enumerate(values)]
    folder = os.path.join(scratch_dir, "store")
    index = StoreIndex(WatchfulStore(folder), "changes", os.path.join(scratch_dir, "refused"), wait_seconds=0)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for _ in range(2):
        index_batch(spark.createDataFrame(rows + rows[:4], RECORD_SCHEMA), 0, index, os.path.join(scratch_dir, "dead"))
    with open(f"{folder}/held", encoding="utf-8") as f:
        assert int(f.read()) == before
    assert {(i[0], i[2]) for request in index.store.requests("changes") for i in request} == {("a", values[0]), ("a", values[1]), ("7", values[7])}
    assert [(r.doc_id, r.offset, r.status) for r in index.refused(spark).collect()] == [("a", 2, 400)]
    dead = spark.read.parquet(os.path.join(scratch_dir, "dead")).collect()
    no_object, no_id = "value is not exactly one JSON object", "document has no usable meta.id"
    assert sorted((r.offset, r.value, r.reason) for r in dead if r.offset > 6) == [(8, "[]", no_object), (10, values[5], no_id), (12, values[6], no_id)]
    assert sorted((r.offset, r.value or "", r.reason) for r in dead if r.offset <= 6) == [(4, "", no_object)] * 2 + [(6, "", no_object)] * 2


def test_a_store_that_stays_down_fails_the_batch():
    class Down:
        def bulk(self, index, items):
            raise ConnectionError("refused")

    with pytest.raises(OSError, match="none of 3 attempts"):
        StoreIndex(Down(), "changes", "", retries=2, wait_seconds=0)._answers([Item("a", (1, 0, 0), "{}")])


def test_requests_have_two_lines_an_item_and_answers_follow_them(monkeypatch):
    store = HttpStore("http://store.example")
    items = [Item("a", (5, 0, 1), '{\n"x": 1.50}'), Item('b"', (6, 1, 2), "{}")]
    lines = store.request_body(items).decode().splitlines()
    assert [json.loads(line)["update"]["_id"] for line in lines[::2]] == ["a", 'b"']
    assert json.loads(lines[1])["script"]["params"] == {"order": [5, 0, 1], "document": {"x": 1.5}}
    reply = {"items": [{"update": {"status": 200}}, {"update": {"status": 400, "error": {"type": "mapping"}}}]}
    monkeypatch.setattr(store, "_send", lambda *request: (200, json.dumps(reply)))
    assert store.bulk("changes", items) == [Answer(200), Answer(400, '{"type": "mapping"}')]
    monkeypatch.setattr(store, "_send", lambda *request: (503, "down"))
    assert store.bulk("changes", items) == [Answer(503, "down")] * 2
