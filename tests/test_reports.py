"""Sessions, trends, issue periods and dead letters against hand-written cases."""

from __future__ import annotations

import datetime as dt
import json
import random

from streamstats.operators import changes, issues
from streamstats.plans import changes as change_jobs
from streamstats.plans import issues as issue_jobs
from streamstats.sources.tables import ISSUE_PAGE_SCHEMA, RECORD_SCHEMA

START = dt.datetime(2026, 5, 4, 12)


def _records(spark, values):
    rows = [(None, v if isinstance(v, str) else json.dumps(v), "t", 0, i, START + dt.timedelta(minutes=m)) for i, (m, v) in enumerate(values)]
    return spark.createDataFrame(rows + rows[:1], RECORD_SCHEMA)


def test_sessions_end_after_a_longer_pause(spark):
    edit = {"user": "ann", "server_name": "a", "length": {"new": 5, "old": 2}}
    found = changes.editor_sessions(_records(spark, [
        (60, edit | {"server_name": 7}), (0, edit), (30, edit | {"length": {"new": 1}}), (91, edit), (0, {"user": ""}), (0, "{")]))
    rows = sorted((r.started_at.minute, r.changes, r.sites, r.growth) for r in found.collect())
    assert rows == [(0, 3, 1, 6), (31, 1, 1, 3)]


def test_sessions_follow_each_record_in_turn(spark):
    rng = random.Random(6)
    events = sorted((rng.choice([15, 30, 31, 400]) * rng.randrange(90), rng.choice("ab"), rng.choice("xyz")) for _ in range(300))
    expected, open_at = [], {}
    for minute, user, site in events:
        session = open_at.get(user)
        if session is None or minute - session["last"] > 30:
            session = open_at[user] = {"user": user, "first": minute, "n": 0, "sites": set()}
            expected.append(session)
        session["last"], session["n"] = minute, session["n"] + 1
        session["sites"].add(site)
    found = changes.editor_sessions(_records(spark, [(m, {"user": u, "server_name": s}) for m, u, s in events]))
    minutes = [(r.user, (r.started_at - START).total_seconds() / 60, (r.ended_at - START).total_seconds() / 60, r.changes, r.sites)
               for r in found.collect()]
    assert sorted(minutes) == sorted((s["user"], s["first"], s["last"], s["n"], len(s["sites"])) for s in expected)


def test_periods_and_dead_letters_of_issues(spark):
    def issue(hour, state):
        return {"url": "u", "html_url": "h", "title": "t", "state": state, "number": 1, "created_at": "2026-05-04T00:00:00Z",
                "updated_at": f"2026-05-04T{hour:02}:00:00Z", "user": {"url": "u", "html_url": "h", "login": "l", "id": 1}}

    listed = [issue(3, "closed"), issue(1, "open"), issue(2, "open"), issue(5, "open"), {"url": "x"}]
    rows = [(i, "o", "r", START, 1, status, {}, body, START) for i, (status, body) in enumerate(
        [(200, json.dumps(listed)), (500, "oops"), (200, "{}")])]
    pages = spark.createDataFrame(rows, ISSUE_PAGE_SCHEMA)
    periods = [(r.started_at.hour, r.ended_at and r.ended_at.hour, r.state) for r in issues.state_periods(pages).orderBy("started_at").collect()]
    assert periods == [(1, 3, "open"), (3, 5, "closed"), (5, None, "open")]
    dead = {(r.fetch_id, r.position, r.status, r.content) for r in issues.page_dead_letters(pages).collect()}
    assert dead == {(0, 4, 200, '{"url":"x"}'), (1, None, 500, "oops"), (2, None, 200, "{}")}


def test_dead_letters_make_up_the_difference(spark, odd_dir):
    counted = change_jobs.ingest_batch_accounting(spark, odd_dir)
    dead = change_jobs.change_index_dead_letters(spark, odd_dir)
    assert dead.count() == counted.selectExpr("sum(skipped)").first()[0]
    assert dead.where("reason IS NULL").count() == 0 and issue_jobs.issue_page_dead_letters(spark, odd_dir).count() > 0
