"""Delivery to a document store that answers for every single document.

Documents go out in bulk requests from the tasks that hold them. Each carries its id and its
record's place in time, and the store keeps the newest record of an id in whatever order they
arrive; so a retried task or a replayed batch changes nothing. Documents that the store refuses
are written to a dead-letter folder with its reason; so are records that are no documents, in the
same pass, so that a batch is read once and never held as a whole. A store that is busy or down is asked again;
if it stays so the batch fails, and its positions are not committed.
"""

from __future__ import annotations

import base64
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REFUSED = "topic string, partition int, offset long, doc_id string, source string, status int, reason string"

#: Run by the store for each document: an older record never replaces a newer one.
KEEP_NEWEST = """
def kept = ctx._source.record_order;
if (kept != null) {
  for (int i = 0; i < kept.size(); i++) {
    if (kept[i] > params.order[i]) { ctx.op = 'noop'; return; }
    if (kept[i] < params.order[i]) { break; }
  }
}
ctx._source = params.document;
ctx._source.record_order = params.order;
"""


class Item(NamedTuple):
    """A document, its id, and its record's time in microseconds, partition and offset."""

    doc_id: str
    order: tuple[int, int, int]
    source: str


class Answer(NamedTuple):
    """What the store says of one item: an HTTP status, and the reason if it is an error."""

    status: int
    reason: str | None = None


class Store(Protocol):
    """A document store as the executors reach it; it must be picklable."""

    def create(self, index: str) -> None:
        """Create an index unless it exists."""

    def bulk(self, index: str, items: list[Item]) -> list[Answer]:
        """Send items in one request; an answer for each, in order."""


class HttpStore:
    """A search engine's bulk interface over HTTP."""

    def __init__(self, url: str, user: str = "", password: str = "", timeout: float = 60):
        self.url, self.timeout = url.rstrip("/"), timeout
        self.auth = base64.b64encode(f"{user}:{password}".encode()).decode() if user and password else None

    def _send(self, method: str, path: str, body: bytes = b"") -> tuple[int, str]:
        request = urllib.request.Request(f"{self.url}/{path}", data=body or None, method=method)
        request.add_header("Content-Type", "application/x-ndjson")
        if self.auth:
            request.add_header("Authorization", f"Basic {self.auth}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    def create(self, index: str) -> None:
        status, _ = self._send("HEAD", index)
        if status == 404:
            status, text = self._send("PUT", index)
            if status >= 300 and "resource_already_exists" not in text:
                raise OSError(f"index {index} could not be created: {text}")
        elif status >= 300:
            raise OSError(f"index {index} could not be looked up: status {status}")

    def request_body(self, items: list[Item]) -> bytes:
        """Two lines for each item. Line breaks in a document can only be white space between its parts."""
        lines = []
        for item in items:
            document = item.source.replace("\r", " ").replace("\n", " ")
            lines.append(json.dumps({"update": {"_id": item.doc_id, "retry_on_conflict": 3}}))
            lines.append(f'{{"scripted_upsert":true,"upsert":{{}},"script":{{"source":{json.dumps(KEEP_NEWEST)},'
                         f'"params":{{"order":{json.dumps(item.order)},"document":{document}}}}}}}')
        return ("\n".join(lines) + "\n").encode("utf-8", "replace")

    def bulk(self, index: str, items: list[Item]) -> list[Answer]:
        status, text = self._send("POST", f"{index}/_bulk", self.request_body(items))
        if status >= 300:
            return [Answer(status, text)] * len(items)
        return [Answer(a["update"]["status"], json.dumps(a["update"]["error"]) if "error" in a["update"] else None)
                for a in json.loads(text)["items"]]


@dataclass(frozen=True)
class StoreIndex:
    """Index ``name`` of a document store; refused documents go to ``dead_letters``,
    as do records that were not sent, without a status.

    A bulk request holds at most ``request_items`` documents and, unless a single one is
    longer, ``request_chars`` characters.
    """

    store: Store
    name: str
    dead_letters: str
    request_items: int = 1000
    request_chars: int = 5_000_000
    retries: int = 5
    wait_seconds: float = 1.0

    def upsert(self, docs: DataFrame, batch_id: int) -> None:
        """Send ``docs`` (doc_id, source, topic, partition, offset, timestamp). Returns once the store has answered for all."""
        self.deliver(docs.withColumn("reason", F.lit(None).cast("string")), batch_id)

    def deliver(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Send ``records`` like :meth:`upsert`, but not those with a ``reason`` against it. Returns these."""
        self.store.create(self.name)
        placed = records.select("topic", "partition", "offset", "doc_id", "source", "reason",
                                F.coalesce(F.unix_micros("timestamp"), F.lit(-1 << 62)).alias("at"))
        folder = os.path.join(self.dead_letters, f"batch={int(batch_id)}")
        placed.mapInPandas(self._not_stored, REFUSED).write.mode("overwrite").parquet(folder)
        return records.sparkSession.read.schema(REFUSED).parquet(folder).where("status IS NULL")

    def refused(self, spark: SparkSession) -> DataFrame:
        """Refused documents of all batches, each record once."""
        letters = spark.read.schema(REFUSED).parquet(self.dead_letters).where("status IS NOT NULL")
        return letters.dropDuplicates(["topic", "partition", "offset"])

    def _not_stored(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends the documents. Yields refused ones with the store's status, and records not sent without a status."""
        for batch in batches:
            unsent = batch["reason"].notna()
            yield batch[unsent].assign(status=None).drop(columns="at")
            batch = batch[~unsent]
            if batch.empty:
                continue
            places = zip(batch["at"].tolist(), batch["partition"].tolist(), batch["offset"].tolist())
            items = [Item(*row) for row in zip(batch["doc_id"], places, batch["source"])]
            answers: list[Answer] = []
            for request in self._requests(items):
                answers += self._answers(request)
            batch = batch.assign(status=[a.status for a in answers], reason=[a.reason for a in answers])
            yield batch[batch["status"] >= 300].drop(columns="at")

    def _requests(self, items: list[Item]) -> Iterator[list[Item]]:
        request: list[Item] = []
        chars = 0
        for item in items:
            if request and (len(request) == self.request_items or chars + len(item.source) > self.request_chars):
                yield request
                request, chars = [], 0
            request.append(item)
            chars += len(item.source)
        if request:
            yield request

    def _answers(self, items: list[Item]) -> list[Answer]:
        """The store's last word on each item; those that it was too busy for are sent again."""
        answers: dict[int, Answer] = {}
        left = list(range(len(items)))
        for attempt in range(self.retries + 1):
            try:
                said = self.store.bulk(self.name, [items[i] for i in left])
            except OSError as err:
                said = [Answer(503, str(err))] * len(left)
            if len(said) != len(left):
                raise ValueError(f"{len(said)} answers for {len(left)} documents")
            answers |= zip(left, said)
            left = [i for i in left if answers[i].status in (409, 429) or answers[i].status >= 500]
            if not left:
                return [answers[i] for i in range(len(items))]
            if attempt < self.retries:
                time.sleep(self.wait_seconds * 2**attempt)
        raise OSError(f"index {self.name} took {len(left)} documents in none of {self.retries + 1} attempts: {answers[left[0]].reason}")
