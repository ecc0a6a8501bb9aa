"""Issue-page jobs against direct Python statements of their rules, plus the
option checks and the parser cases of the typed issue record."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamstats.operators import issues as I
from streamstats.plans import issues
from streamstats.session import configure
from streamstats.sources.tables import ISSUE_PAGE_SCHEMA
from tests import brute_force as B
from tests.conftest import read_rows, rows_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def pages(folder):
    return read_rows(folder, "issue_pages")


def _naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_explode_and_validate(spark, folder, pages):
    want = {(p["fetch_id"], pos): e for p, pos, e in B.page_elements(pages)}
    got = {(r["fetch_id"], r["position"]): json.loads(r["element"]) for r in rows_of(issues.issue_page_explode(spark, folder))}
    assert got == want
    checked = {(r["fetch_id"], r["position"]): r for r in rows_of(issues.issue_parse_validate(spark, folder))}
    assert {k: r["valid"] for k, r in checked.items()} == {k: B.valid_issue(e) for k, e in want.items()}
    assert all((r["reason"] is None) == r["valid"] for r in checked.values())


def test_epoch_millis_and_clamp(spark, folder, pages):
    want = {
        (p["fetch_id"], pos): (B.iso_millis(e.get("created_at")), B.iso_millis(e.get("updated_at")))
        for p, pos, e in B.page_elements(pages) if isinstance(e, dict)
    }
    got = {(r["fetch_id"], r["position"]): (r["created_ms"], r["updated_ms"])
           for r in rows_of(issues.iso_to_epoch_millis(spark, folder))}
    assert got == want
    clamp = {(r["fetch_id"], r["position"]): r for r in rows_of(issues.cursor_clamp(spark, folder))}
    for p, pos, e in B.page_elements(pages):
        if not B.valid_issue(e):
            assert (p["fetch_id"], pos) not in clamp
            continue
        row = clamp[(p["fetch_id"], pos)]
        updated = dt.datetime.fromtimestamp(B.iso_millis(e["updated_at"]) / 1000, UTC)
        assert row["updated_at"].replace(tzinfo=UTC) == updated
        assert row["resume_at"].replace(tzinfo=UTC) == max(updated, p["since"].astimezone(UTC))


def _valid(pages):
    for p, pos, e in B.page_elements(pages):
        if B.valid_issue(e):
            yield p, pos, e


def test_latest_versions_and_pagination(spark, folder, pages):
    best = {}
    for p, pos, e in _valid(pages):
        key = (p["owner"], p["repository"], e["number"])
        rank = (B.iso_millis(e["updated_at"]), p["fetched_at"], p["fetch_id"], pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, e)
    got = {(r["owner"], r["repository"], r["number"]): r for r in rows_of(issues.issue_latest_versions(spark, folder))}
    assert set(got) == set(best)
    for key, (rank, e) in best.items():
        row = got[key]
        assert int(row["updated_at"].replace(tzinfo=UTC).timestamp() * 1000) == rank[0]
        assert (row["title"], row["state"], row["user_login"]) == (e["title"], e["state"], e["user"]["login"])
        assert row["is_pull_request"] == isinstance(e.get("pull_request"), dict)
    for size in (100, 7):
        layout = {(r["owner"], r["repository"], r["number"]): (r["page"], r["slot"])
                  for r in rows_of(issues.issue_pagination(spark, folder, size))}
        per_repo = collections.defaultdict(list)
        for (owner, repo, number), (rank, _) in best.items():
            per_repo[(owner, repo)].append((rank[0], number))
        want = {}
        for (owner, repo), items in per_repo.items():
            for k, (_, number) in enumerate(sorted(items)):
                want[(owner, repo, number)] = (k // size + 1, k % size + 1)
        assert layout == want


def test_since_and_high_water(spark, folder, pages):
    since = dt.datetime(2026, 5, 5, tzinfo=UTC)
    versions = {(p["owner"], p["repository"], e["number"], B.iso_millis(e["updated_at"])) for p, _, e in _valid(pages)}
    got = {(r["owner"], r["repository"], r["number"], int(r["updated_at"].replace(tzinfo=UTC).timestamp() * 1000))
           for r in rows_of(issues.issue_since_filter(spark, folder, since))}
    assert got == {v for v in versions if v[3] >= since.timestamp() * 1000}
    start = dt.datetime(2026, 5, 4, tzinfo=UTC)
    newest = collections.defaultdict(lambda: start)
    for p in pages:
        newest[(p["owner"], p["repository"])]
    for p, _, e in _valid(pages):
        t = dt.datetime.fromtimestamp(B.iso_millis(e["updated_at"]) / 1000, UTC)
        newest[(p["owner"], p["repository"])] = max(newest[(p["owner"], p["repository"])], t)
    got = {(r["owner"], r["repository"]): r["updated_at"].replace(tzinfo=UTC)
           for r in rows_of(issues.issue_high_water(spark, folder, start))}
    assert got == dict(newest)


def _page_rows(pages):
    rows = {}
    for p in pages:
        if p["status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        if isinstance(body, list):
            valid = [B.iso_millis(e["updated_at"]) for e in body if B.valid_issue(e)]
            rows[p["fetch_id"]] = (p, len(body), max(valid) if valid else None)
    return rows


def _replayed(pages, size, start):
    """Each response's cursor: failed ones keep it, full pages turn the page, others move on from the last known update."""
    found, state, arrays = {}, {}, _page_rows(pages)
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["fetch_id"])):
        since, page, known = state.get((p["owner"], p["repository"]), (start, 1, None))
        if p["fetch_id"] in arrays:
            _, n, newest = arrays[p["fetch_id"]]
            known = known if newest is None else dt.datetime.fromtimestamp(newest / 1000, UTC) + dt.timedelta(seconds=1)
            since, page = (since, page + 1) if n == size else (known or since, 1)
        state[p["owner"], p["repository"]] = since, page, known
        found[p["fetch_id"]] = since, page
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_cursor_replay(spark, data_root, scale):
    start = dt.datetime(2026, 5, 4, tzinfo=UTC)
    pages = read_rows(f"{data_root}/{scale}", "issue_pages")
    for size in (100, 3):
        got = {r["fetch_id"]: (r["since"].replace(tzinfo=UTC), r["next_page"])
               for r in rows_of(issues.issue_cursor_replay(spark, f"{data_root}/{scale}", size, start))}
        assert got == _replayed(pages, size, start)
        assert len(got) == len(pages)


def test_cursor_replay_outlives_failed_and_empty_pages(spark):
    """Made-up responses: a full page, a failure, a body that is no array, an empty page, a failure."""
    start = dt.datetime(2026, 5, 4, tzinfo=UTC)
    user = {"url": "u", "html_url": "h", "login": "l", "id": 1}
    issue = {"url": "u", "html_url": "h", "title": "t", "state": "open", "number": 1, "user": user,
             "created_at": "2026-05-04T01:00:00Z", "updated_at": "2026-05-04T02:00:00Z"}
    bodies = [(200, json.dumps([issue])), (500, "[]"), (200, "{}"), (200, "[]"), (403, "no")]
    rows = [(i, "o", "r", start, 1, status, {}, body, start + dt.timedelta(minutes=i)) for i, (status, body) in enumerate(bodies)]
    replayed = I.replay_cursors(spark.createDataFrame(rows, ISSUE_PAGE_SCHEMA), start, 1)
    moved = dt.datetime(2026, 5, 4, 2, 0, 1, tzinfo=UTC)
    assert {r["fetch_id"]: (r["since"].replace(tzinfo=UTC), r["next_page"]) for r in rows_of(replayed)} == {
        0: (start, 2), 1: (start, 2), 2: (start, 2), 3: (moved, 1), 4: (moved, 1)}


def test_next_cursor(spark, folder, pages):
    for size in (100, 3):
        latest = {}
        for fetch_id, (p, n, newest) in _page_rows(pages).items():
            step = (p["fetched_at"], fetch_id, n, newest, p)
            latest[p["owner"], p["repository"]] = max(latest.get((p["owner"], p["repository"]), step), step, key=lambda s: s[:2])
        want = {}
        for repo, (_, _, n, newest, p) in latest.items():
            since = p["since"].astimezone(UTC)
            if n != size and newest is not None:
                since = dt.datetime.fromtimestamp(newest / 1000, UTC) + dt.timedelta(seconds=1)
            want[repo] = (since, p["page"] + 1 if n == size else 1)
        got = {(r["owner"], r["repository"]): (r["since"].replace(tzinfo=UTC), r["next_page"])
               for r in rows_of(issues.issue_next_cursor(spark, folder, size))}
        assert got == want


def test_rate_limit_waits(spark, data_root):
    folder = f"{data_root}/sf0.1"
    want = {}
    for p in read_rows(folder, "issue_pages"):
        headers = dict(p["headers"])
        rem, reset = headers.get("X-RateLimit-Remaining"), headers.get("X-RateLimit-Reset")
        if not (rem and reset and rem.isdigit() and reset.isdigit()):
            continue
        remaining = int(rem)
        if remaining > 10:
            continue
        fetched = p["fetched_at"].astimezone(UTC)
        micros = int(reset) * 1_000_000 - int(fetched.timestamp()) * 1_000_000 - fetched.microsecond
        delta = micros // 1_000_000
        wait = delta if remaining == 0 else -(-delta // remaining)
        want[p["fetch_id"]] = (p["status"], remaining, max(wait, 0))
    got = {r["fetch_id"]: (r["status"], r["remaining"], r["wait_s"]) for r in rows_of(issues.issue_rate_limit_waits(spark, folder))}
    assert got == want and want


# An issue as the listing API returns it (values made up for the test).
SAMPLE_ISSUE = {
    "url": "https://api.tracker.example/repos/acme/widgets/issues/2800",
    "html_url": "https://tracker.example/acme/widgets/pull/2800",
    "id": 219155037,
    "number": 2800,
    "title": "Fix the widget rendering …",
    "user": {"login": "octo", "id": 12345, "url": "https://api.tracker.example/users/octo",
             "html_url": "https://tracker.example/octo", "site_admin": False, "type": "User"},
    "labels": [],
    "state": "closed",
    "locked": False,
    "assignee": None,
    "assignees": [],
    "milestone": None,
    "comments": 12,
    "created_at": "2017-04-04T06:47:09Z",
    "updated_at": "2017-04-19T22:36:21Z",
    "closed_at": "2017-04-19T22:36:21Z",
    "pull_request": {"url": "https://api.tracker.example/repos/acme/widgets/pulls/2800",
                     "html_url": "https://tracker.example/acme/widgets/pull/2800",
                     "diff_url": "https://tracker.example/acme/widgets/pull/2800.diff",
                     "patch_url": "https://tracker.example/acme/widgets/pull/2800.patch"},
    "body": "text",
}


def _variants():
    yield "sample", dict(SAMPLE_ISSUE), True
    no_pr = dict(SAMPLE_ISSUE)
    no_pr.pop("pull_request")
    yield "no pull request", no_pr, True
    yield "null pull request", {**SAMPLE_ISSUE, "pull_request": None}, True
    yield "pull request without html_url", {**SAMPLE_ISSUE, "pull_request": {"url": "u"}}, False
    for field in ("url", "html_url", "title", "number", "state", "created_at", "updated_at", "user"):
        broken = dict(SAMPLE_ISSUE)
        broken.pop(field)
        yield f"missing {field}", broken, False
    yield "date without time", {**SAMPLE_ISSUE, "created_at": "2017-04-04"}, False
    yield "fractional seconds", {**SAMPLE_ISSUE, "updated_at": "2017-04-19T22:36:21.987654Z"}, True
    yield "number beyond 32 bits", {**SAMPLE_ISSUE, "number": 2**31}, False
    yield "user without id", {**SAMPLE_ISSUE, "user": {k: v for k, v in SAMPLE_ISSUE["user"].items() if k != "id"}}, False
    yield "not an object", [1, 2], False


def test_issue_record_fields(spark):
    configure(spark)
    cases = list(_variants())
    body = json.dumps([c[1] for c in cases])
    page = [(1, "acme", "widgets", dt.datetime(2017, 1, 1, tzinfo=UTC), 1, 200, {}, body, dt.datetime(2017, 5, 1, tzinfo=UTC))]
    pages = spark.createDataFrame(page, ISSUE_PAGE_SCHEMA)
    checked = {r["position"]: r["valid"] for r in rows_of(I.validate_issues(pages))}
    assert [checked[i] for i in range(len(cases))] == [c[2] for c in cases]
    typed = {r["position"]: r for r in rows_of(I.valid_issues(pages))}
    first = typed[0]
    assert first["number"] == 2800 and first["state"] == "closed" and first["title"].endswith("…")
    assert first["created_ms"] == 1491288429000 and first["updated_ms"] == 1492641381000
    assert (first["user_id"], first["user_login"]) == (12345, "octo")
    assert first["pr_html_url"].endswith("/pull/2800") and typed[1]["pr_url"] is None and typed[2]["pr_url"] is None
    assert typed[[c[0] for c in cases].index("fractional seconds")]["updated_ms"] == 1492641381987
    wrapped = rows_of(I.wrap_issue_records(I.issue_versions(pages)))
    for row in wrapped:
        key, value = json.loads(row["key"]), json.loads(row["value"])
        assert key["schema"]["name"] == "issue_key" and key["schema"]["version"] == 1
        assert key["payload"] == {"owner": "acme", "repository": "widgets", "number": 2800}
        assert "html_url" not in value["payload"] and value["payload"]["user"]["id"] == 12345


@pytest.mark.parametrize("size", [1, 100])
def test_batch_size_accepted(size):
    assert I.check_batch_size(size) == size


@pytest.mark.parametrize("size", [-1, 0, 101])
def test_batch_size_rejected(size):
    with pytest.raises(ValueError):
        I.check_batch_size(size)


def test_since_option():
    assert I.check_since("2017-04-26T01:23:45Z") == dt.datetime(2017, 4, 26, 1, 23, 45, tzinfo=UTC)
    with pytest.raises(ValueError):
        I.check_since("not-a-date")


def test_later_instant_wins(spark):
    a, b = dt.datetime(2017, 4, 26, 1, 23, 45, tzinfo=UTC), dt.datetime(2017, 4, 26, 1, 23, 46, tzinfo=UTC)
    df = spark.createDataFrame([(a, b), (b, a)], "a timestamp, b timestamp")
    got = [r[0].replace(tzinfo=UTC) for r in df.select(F.greatest("a", "b")).collect()]
    assert got == [b, b]


def test_daily_activity(spark, folder, pages):
    seen = set()
    for p, _, e in _valid(pages):
        seen.add((p["owner"], p["repository"], e["number"], B.iso_millis(e["updated_at"]), isinstance(e.get("pull_request"), dict)))
    cells = collections.defaultdict(lambda: (set(), set()))
    for owner, repo, number, ms, is_pr in seen:
        day = dt.datetime.fromtimestamp(ms / 1000, UTC).date()
        cells[(owner, repo, day)][1 if is_pr else 0].add(number)
    got = {(r["owner"], r["repository"], r["day"]): (r["issues_updated"], r["pull_requests_updated"])
           for r in rows_of(issues.repository_daily_activity(spark, folder))}
    assert got == {k: (len(a), len(b)) for k, (a, b) in cells.items()}
