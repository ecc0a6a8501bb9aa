"""Sink-style jobs: what they publish, against direct Python statements."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
from streamstats.plans import changes, issues
from tests import brute_force as B
from tests.conftest import read_rows, rows_of

TERMS = ("programming", "java", "kafka", "scala")


def _accepted(folder, need_schema=True):
    out = {}
    for r in read_rows(folder, "post_records"):
        doc = B.strict_object(r["value"])
        if doc is B.INVALID or not isinstance(doc.get("payload"), dict) or (need_schema and "schema" not in doc):
            continue
        out[(r["topic"], r["partition"], r["offset"])] = (r, doc["payload"])
    return out


def _mentions(text):
    if not isinstance(text, str):
        return False
    low = text.lower()
    for term in TERMS:
        for m in re.finditer(re.escape(term), low):
            before = low[m.start() - 1] if m.start() else ""
            after = low[m.end()] if m.end() < len(low) else ""
            if not (before.isalnum() or before == "_") and not (after.isalnum() or after == "_"):
                return True
    return False


def test_change_index_by_coordinates(spark, odd_dir):
    want = {}
    for r in B.distinct_records(read_rows(odd_dir, "change_records")):
        if B.strict_object(r["value"]) is not B.INVALID:
            want[f"{r['topic']}+{r['partition']}+{r['offset']}"] = r["value"]
    got = {r["doc_id"]: r["source"] for r in rows_of(changes.change_index_by_coordinates(spark, odd_dir))}
    assert got == want


def test_issue_source_records(spark, odd_dir):
    want = {}
    for page, pos, e in B.page_elements(read_rows(odd_dir, "issue_pages")):
        if B.valid_issue(e):
            key = (page["owner"], page["repository"], e["number"], B.iso_millis(e["updated_at"]))
            want[key] = (e["url"], e["title"], e["state"], B.iso_millis(e["created_at"]), e["user"]["login"],
                         (e.get("pull_request") or {}).get("html_url"))
    got = {(r["owner"], r["repository"], r["number"], r["updated_at"]):
           (r["url"], r["title"], r["state"], r["created_at"], r["user_login"], r["pr_html_url"])
           for r in rows_of(issues.issue_source_ingest(spark, odd_dir))}
    assert set(got) == set(want)
    assert all(got[k][:5] == want[k][:5] for k in want)
    wrapped = rows_of(issues.envelope_wrap(spark, odd_dir))
    assert {(r["owner"], r["repository"], r["number"], r["updated_at"]) for r in wrapped} == set(want)
    for r in wrapped:
        key = json.loads(r["key"])
        assert key["payload"] == {"owner": r["owner"], "repository": r["repository"], "number": r["number"]}
        assert json.loads(r["value"])["payload"]["updated_at"] == r["updated_at"]
