"""The issue-listing data source, replaying recorded responses from the landed pages."""

from __future__ import annotations

import collections
import json
import os

from streamstats.operators import issues as I
from streamstats.sources.issue_api import IssueListingReader, IssueListingSource, IssueListingStreamReader
from tests.conftest import rows_of


def replay_source(recorded: list[dict]) -> type[IssueListingSource]:
    """The issue-listing source with recorded responses, served in the order they were fetched."""
    class ReplayTransport:
        def __init__(self, owner: str, repository: str):
            own = [r for r in recorded if (r["owner"], r["repository"]) == (owner, repository)]
            self.pending = collections.defaultdict(list)
            for row in sorted(own, key=lambda r: (r["fetched_at"], r["fetch_id"])):
                self.pending[row["page"]].append(row)

        def fetch(self, owner, repository, since, page, per_page):
            if not self.pending[page]:
                return 200, {}, "[]"
            row = self.pending[page].pop(0)
            return row["status"], dict(row["headers"] or {}), row["body"]

    class ReplayReader(IssueListingReader):
        def transport(self, owner, repository):
            return ReplayTransport(owner, repository)

    class ReplaySource(IssueListingSource):
        @classmethod
        def name(cls):
            return "issue_listing_replay"

        def reader(self, schema):
            return ReplayReader(dict(self.options))

    return ReplaySource


def test_replayed_listing_lands_the_recorded_pages(spark, small_dir):
    recorded = rows_of(spark.read.parquet(os.path.join(small_dir, "issue_pages.parquet")))
    spark.dataSource.register(replay_source(recorded))
    repos = sorted({f"{r['owner']}/{r['repository']}" for r in recorded})
    landed = (
        spark.read.format("issue_listing_replay")
        .option("repositories", ",".join(repos))
        .option("since", "2026-05-04T00:00:00Z")
        .option("backoff_seconds", "0")
        .option("max_wait_seconds", "0")
        .option("max_retries", "100")
        .load()
    )
    rows = rows_of(landed)
    per_repo = collections.defaultdict(list)
    for r in rows:
        per_repo[(r["owner"], r["repository"])].append(r)
    recorded_by = collections.defaultdict(list)
    for r in recorded:
        recorded_by[(r["owner"], r["repository"])].append(r)
    for repo, got in per_repo.items():
        bodies = collections.Counter(r["body"] for r in got if r["body"] != "[]")
        want = collections.Counter(r["body"] for r in recorded_by[repo])
        assert not bodies - want
        sizes = [len(json.loads(r["body"])) for r in got if r["status"] == 200 and r["body"].startswith("[")]
        assert all(size == 100 for size in sizes[:-1])
    assert {r["fetch_id"] for r in rows} and len({r["fetch_id"] for r in rows}) == len(rows)
    versions = rows_of(I.valid_issues(landed))
    assert all(v["number"] is not None for v in versions)


def listing_at(state_file: str) -> type[IssueListingSource]:
    """The issue-listing source over made-up issues in a file: repository -> issues, or None where it fails."""
    class FileTransport:
        def __init__(self, name):
            with open(state_file, encoding="utf-8") as lines:
                self.issues = json.load(lines)[name]

        def newest(self, owner, repository):
            if self.issues is None:
                return 500, {}, "down"
            return 200, {}, json.dumps(sorted(self.issues, key=lambda i: i["updated_at"])[-1:])

        def fetch(self, owner, repository, since, page, per_page):
            served = sorted((i for i in self.issues if i["updated_at"] >= since), key=lambda i: i["updated_at"])
            return 200, {}, json.dumps(served[(page - 1) * per_page: page * per_page])

    class FileStreamReader(IssueListingStreamReader):
        def transport(self, owner, repository):
            return FileTransport(f"{owner}/{repository}")

    class FileSource(IssueListingSource):
        @classmethod
        def name(cls):
            return "issue_listing_file"

        def streamReader(self, schema):
            return FileStreamReader(dict(self.options))

    return FileSource


def test_a_repository_that_fails_keeps_its_offset(scratch_dir):
    state = os.path.join(scratch_dir, "issues.json")
    options = {"repositories": "o/a,o/b", "since": "2026-05-04T00:00:00Z"}
    reader = listing_at(state)(options).streamReader(None)
    listings = {"o/a": [{"updated_at": "2026-05-04T01:00:00Z"}], "o/b": None}

    def latest():
        with open(state, "w", encoding="utf-8") as out:
            json.dump(listings, out)
        return reader.latestOffset()

    saved = {"o/a": "2026-05-04T00:30:00Z", "o/b": "2026-05-04T00:40:00Z"}
    first = latest()
    assert [(p.repository, p.since) for p in reader.partitions(saved, first)] == [("a", saved["o/a"])]
    assert latest() == {"o/a": "2026-05-04T01:00:00Z", "o/b": saved["o/b"]}
