"""A Spark data source that lands issue-listing responses, one input partition
per repository, fetched on the executors, once or as a stream.

``spark.read.format("issue_listing")`` with options:

* ``repositories`` - comma-separated ``owner/repository`` names (required);
* ``since`` - ISO-8601 instant, the lower bound on update time (default: one year ago);
* ``batch_size`` - page size, 1 to 100 (default 100);
* ``auth_user`` and ``auth_password`` - basic authentication, used only when both are set;
* ``base_url`` - API root;
* ``max_retries`` (default 3), ``backoff_seconds`` (default 5) and ``max_wait_seconds``
  (default 3600) bound the waits.

Each repository is paged in update order from ``since``: a full page moves to the next
page, a short page ends the load. Status 401 fails the task; 403 waits until the quota
resets, at most ``max_wait_seconds``; other statuses and transport errors are retried
after a back-off, at most ``max_retries`` times. After a response with 1 to 10 calls
left, the task pauses for ``ceil((reset - now) / remaining)`` seconds. Every response,
failed ones included, becomes one row with the landed-page columns, ready for
:mod:`streamstats.operators.issues`.

``spark.readStream.format("issue_listing")`` takes the same options and keeps one offset per
repository in the query's checkpoint: its newest update so far. Each trigger asks for every
repository's newest update and lists only repositories where it moved, each from its own
offset. The bound is inclusive, so the issues updated at that very instant come again;
:class:`streamstats.streaming.issue_source.IssueSource` leaves out what it has delivered.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import logging
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

log = logging.getLogger(__name__)

SCHEMA = (
    "fetch_id bigint, owner string, repository string, since timestamp, page int, status int, "
    "headers map<string,string>, body string, fetched_at timestamp"
)


class RepositoryPartition(InputPartition):
    def __init__(self, owner: str, repository: str, since: str):
        super().__init__(f"{owner}/{repository}")
        self.owner = owner
        self.repository = repository
        self.since = since


class HttpTransport:
    """Listing requests over HTTPS."""

    def __init__(self, options: dict):
        self.base = options.get("base_url", "https://api.github.com").rstrip("/")
        user, password = options.get("auth_user", ""), options.get("auth_password", "")
        self.auth = base64.b64encode(f"{user}:{password}".encode()).decode() if user and password else None

    def fetch(self, owner: str, repository: str, since: str, page: int, per_page: int) -> tuple[int, dict, str]:
        return self._list(owner, repository, {"direction": "asc", "since": since, "per_page": per_page, "page": page})

    def newest(self, owner: str, repository: str) -> tuple[int, dict, str]:
        """A listing of only the issue updated last."""
        return self._list(owner, repository, {"direction": "desc", "per_page": 1})

    def _list(self, owner: str, repository: str, options: dict) -> tuple[int, dict, str]:
        query = urllib.parse.urlencode({"state": "all", "sort": "updated"} | options)
        request = urllib.request.Request(f"{self.base}/repos/{owner}/{repository}/issues?{query}")
        if self.auth:
            request.add_header("Authorization", f"Basic {self.auth}")
        try:
            with urllib.request.urlopen(request, timeout=30) as response:
                return response.status, dict(response.headers.items()), response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers.items()), err.read().decode("utf-8", "replace")


def _fetch_id(*parts) -> int:
    digest = hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


def _page_size(body: str) -> int | None:
    try:
        items = json.loads(body)
    except (TypeError, ValueError):
        return None
    return len(items) if isinstance(items, list) else None


def _pause_after(headers: dict, now: float) -> float:
    try:
        remaining = int(headers.get("X-RateLimit-Remaining", ""))
        reset = int(headers.get("X-RateLimit-Reset", ""))
    except ValueError:
        return 0.0
    if 1 <= remaining <= 10:
        return max(0.0, math.ceil((reset - now) / remaining))
    return 0.0


class Listing:
    """What the batch and the stream reader share: options, repositories and paging."""

    def __init__(self, options: dict):
        self.options = options
        year_ago = dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=365)
        self.since = options.get("since", year_ago.strftime("%Y-%m-%dT%H:%M:%SZ"))

    def repositories(self) -> list[str]:
        names = [n.strip() for n in self.options.get("repositories", "").split(",") if n.strip()]
        if not names:
            raise ValueError("option 'repositories' names no owner/repository")
        return names

    def transport(self, owner: str, repository: str) -> HttpTransport:
        """What fetches the pages of one repository."""
        return HttpTransport(self.options)

    def read(self, partition: RepositoryPartition) -> Iterator[tuple]:
        opts = self.options
        batch = int(opts.get("batch_size", "100"))
        if not 1 <= batch <= 100:
            raise ValueError(f"batch size must be from 1 to 100, got {batch}")
        since_text = partition.since
        since = dt.datetime.fromisoformat(since_text.replace("Z", "+00:00"))
        retries, backoff = int(opts.get("max_retries", "3")), float(opts.get("backoff_seconds", "5"))
        max_wait = float(opts.get("max_wait_seconds", "3600"))
        transport = self.transport(partition.owner, partition.repository)
        page, failures = 1, 0
        while True:
            fetched_at = dt.datetime.now(dt.timezone.utc)
            try:
                status, headers, body = transport.fetch(partition.owner, partition.repository, since_text, page, batch)
            except OSError as err:
                status, headers, body = 0, {}, json.dumps({"error": str(err)})
            yield (
                _fetch_id(partition.owner, partition.repository, since_text, page, fetched_at.isoformat()),
                partition.owner, partition.repository, since, page, status, headers, body, fetched_at,
            )
            if status == 200:
                failures = 0
                time.sleep(min(max_wait, _pause_after(headers, time.time())))
                if _page_size(body) == batch:
                    page += 1
                    continue
                return
            if status == 401:
                raise PermissionError(f"listing {partition.owner}/{partition.repository} was refused (401)")
            failures += 1
            if failures > retries:
                raise OSError(f"listing {partition.owner}/{partition.repository} failed {failures} times, last with {status}")
            if status == 403:
                reset = float(headers.get("X-RateLimit-Reset", "0") or 0)
                time.sleep(min(max_wait, max(0.0, reset - time.time())))
            else:
                time.sleep(backoff)


class IssueListingReader(Listing, DataSourceReader):
    def partitions(self):
        return [RepositoryPartition(*name.split("/", 1), self.since) for name in self.repositories()]


class IssueListingStreamReader(Listing, DataSourceStreamReader):
    """Offsets map each repository to the instant of its newest update.

    A repository that cannot be asked keeps its offset and is tried again with the next
    trigger. If the query restarts before its offset is known again, it is listed from
    ``since``: issues come twice then, but none is lost."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.known: dict[str, str] = {}

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.repositories(), self.since)

    def latestOffset(self) -> dict:
        names = self.repositories()
        with ThreadPoolExecutor(max_workers=min(16, len(names))) as pool:
            newest = dict(zip(names, pool.map(self._newest_update, names)))
        self.known |= {name: at for name, at in newest.items() if at}
        return {name: self.known[name] for name in names if name in self.known}

    def _newest_update(self, name: str) -> str | None:
        """The newest update of a repository, ``since`` if it has none later, None if it cannot be asked."""
        try:
            status, _, body = self.transport(*name.split("/", 1)).newest(*name.split("/", 1))
            if status == 200:
                return max([self.since, *[issue["updated_at"] for issue in json.loads(body)]])
            log.warning("newest issue of %s: status %s", name, status)
        except (OSError, ValueError, TypeError, KeyError) as err:
            log.warning("newest issue of %s: %s", name, err)
        return None

    def partitions(self, start: dict, end: dict) -> list[RepositoryPartition]:
        self.known = start | self.known
        return [RepositoryPartition(*name.split("/", 1), start.get(name, self.since))
                for name in sorted(end) if end[name] != start.get(name, self.since)]


class IssueListingSource(DataSource):
    """``format("issue_listing")``: landed issue-listing responses, one partition per repository."""

    @classmethod
    def name(cls) -> str:
        return "issue_listing"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> IssueListingReader:
        return IssueListingReader(dict(self.options))

    def streamReader(self, schema) -> IssueListingStreamReader:
        return IssueListingStreamReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("issue_listing")`` available in this session."""
    spark.dataSource.register(IssueListingSource)
