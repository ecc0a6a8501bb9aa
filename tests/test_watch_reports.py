"""Event tables, title mentions, site anomalies and issue backlogs against direct statements of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import math
import random
import re
import time

import pytest
from streamstats.operators.changes import editor_sessions
from streamstats.operators.mentions import find_mentions
from streamstats.plans import changes, issues
from streamstats.session import configure
from streamstats.sources.tables import RECORD_SCHEMA
from tests import brute_force as B
from tests.conftest import read_rows

HOUR = dt.timedelta(hours=1)


def _simple_lower(text):
    return "".join("i" if c == "İ" else c.lower() for c in text)


def _is_word(c):
    return c == "_" or c.isalpha() or c.isnumeric()


def _mentions(text, term):
    at = text.find(term)
    while at >= 0:
        end = at + len(term)
        if not (at and _is_word(text[at - 1])) and not (end < len(text) and _is_word(text[end])):
            return True
        at = text.find(term, at + 1)
    return False


def test_terms_of_common_words_are_not_tried_on_every_text(spark):
    configure(spark)
    words = [f"w{i}" for i in range(36)]
    texts = [(i, " ".join(random.Random(i).sample(words, 36))) for i in range(2000)]
    terms = spark.createDataFrame([(" ".join(t),) for t in itertools.product(words, repeat=3)], "term string")
    begun = time.monotonic()
    assert find_mentions(spark.createDataFrame(texts, "id int, text string"), terms).count() == 2000 * 34
    assert time.monotonic() - begun < 40  # 93 million pairs of a text and a term that share their words


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sites_against_their_last_day(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts = collections.Counter()
    for r in B.distinct_records(read_rows(folder, "change_records")):
        counts[B.website(r["value"]), r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)] += 1
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    expected = {}
    for site in {s for s, _ in counts}:
        hour = first + 24 * HOUR
        while hour <= last:
            before = [counts[site, hour - k * HOUR] for k in range(1, 25)]
            now = counts[site, hour]
            if now or any(before):
                mean = sum(before) / 24
                deviation = math.sqrt(sum((b - mean) ** 2 for b in before) / 24)
                expected[hour, site] = (now, mean, (now - mean) / deviation if len(set(before)) > 1 else None)
            hour += HOUR
    rows = changes.site_activity_anomalies(spark, folder).collect()
    found = {(r.hour_start.replace(tzinfo=None), r.website): (r["count"], r.usual, r.score) for r in rows}
    assert len(found) == len(rows) and set(found) == set(expected)
    for key, (now, mean, score) in expected.items():
        assert found[key][0] == now and found[key][1] == pytest.approx(mean)
        assert (found[key][2] is None) if score is None else found[key][2] == pytest.approx(score)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backlog_follows_every_issue(spark, request, folder):
    folder = request.getfixturevalue(folder)
    seen, begun = collections.defaultdict(dict), {}
    for page, position, e in B.page_elements(read_rows(folder, "issue_pages")):
        if not B.valid_issue(e):
            continue
        key, updated = (page["owner"], page["repository"], e["number"]), B.iso_millis(e["updated_at"])
        place = (page["fetched_at"], page["fetch_id"], position)
        seen[key][updated] = max(seen[key].get(updated, (place, "")), (place, e["state"]))
        begun[key] = min(begun.get(key, updated), updated, B.iso_millis(e["created_at"]))

    def day(millis):
        return dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc).date()

    moves = collections.defaultdict(lambda: [0, 0])
    for key, versions in seen.items():
        moves[(*key[:2], day(begun[key]))][0] += 1
        closed = False
        for updated in sorted(versions):
            if (versions[updated][1] == "closed") != closed:
                closed = not closed
                moves[(*key[:2], day(updated))][closed] += 1
    expected, still = set(), collections.Counter()
    for (owner, repository, on), (opened, closed) in sorted(moves.items()):
        still[owner, repository] += opened - closed
        expected.add((owner, repository, on, opened, closed, still[owner, repository]))
    rows = [tuple(r) for r in issues.repository_backlog(spark, folder).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_growth_beyond_64_bits(spark):
    configure(spark)
    top = 2**63 - 1
    edits = [("a", top, -top), ("a", -top, top), ("b", top, -top)]
    rows = [(None, json.dumps({"user": u, "length": {"new": new, "old": old}}), "t", 0, i, dt.datetime(2026, 5, 4))
            for i, (u, new, old) in enumerate(edits)]
    found = editor_sessions(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert {r.user: r.growth for r in found.collect()} == {"a": 0, "b": None}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_events_keep_every_typed_field(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def whole(value, bits):
        return int(value) if isinstance(value, int) and not isinstance(value, bool) and -(2**bits) <= value < 2**bits else None

    def only(value, kind):
        return value if isinstance(value, kind) else None

    expected = {}
    for r in B.distinct_records(read_rows(folder, "change_records")):
        doc = B.strict_object(r["value"])
        if doc is B.INVALID:
            continue
        pairs = [doc.get(k) if isinstance(doc.get(k), dict) else {} for k in ("length", "revision")]
        seconds = whole(doc.get("timestamp"), 37)
        label = B.label(r["value"])
        expected[r["topic"], r["partition"], r["offset"]] = (
            r["timestamp"].replace(tzinfo=None), B.document_id(r["value"]),
            None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds),
            only(doc.get("type"), str), whole(doc.get("namespace"), 31), B.website(r["value"]) if "server_name" in doc else None,
            *[only(doc.get(k), str) for k in ("title", "comment", "user")], None if label == "parse-error" else label == "bot",
            only(doc.get("minor"), bool), only(doc.get("log_type"), str), *[whole(p.get(k), 63) for p in pairs for k in ("old", "new")])
    rows = [tuple(r) for r in changes.change_event_table(spark, folder).collect()]
    assert {r[:3]: r[3:] for r in rows} == expected and len(rows) == len(expected)
