"""Physical-plan guards: scans read only the columns a job needs, and no filter
re-parses JSON that a projection beneath it already parsed."""

from __future__ import annotations

import re

import pytest

from streamstats.plans import changes, issues


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_columns(plan: str, table: str) -> list[set[str]]:
    found = []
    for line in plan.splitlines():
        if "FileScan" in line and table in line:
            cols = re.search(r"FileScan parquet \[([^\]]*)\]", line)
            found.append({c.split("#")[0] for c in cols.group(1).split(",")} if cols else set())
    return found


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(changes.ten_second_counts(spark, small_dir))
    assert _scan_columns(plan, "change_records") == [{"topic", "partition", "offset", "timestamp"}]
    plan = _plan(changes.site_minute_counts(spark, small_dir))
    assert all("key" not in cols for cols in _scan_columns(plan, "change_records"))


@pytest.mark.parametrize("job", [
    changes.document_id_extract, changes.top_sites_per_hour, changes.repeated_document_ids,
    changes.index_document_counts, changes.distinct_sites_per_hour_approx,
    issues.issue_latest_versions,
    changes.bot_counts, changes.site_minute_counts, changes.bot_counts_by_site_minute, changes.count_changelog,
    changes.malformed_document_drop, changes.ingest_batch_accounting,
    
    issues.issue_page_explode, issues.iso_to_epoch_millis, issues.cursor_clamp, issues.issue_since_filter,
    issues.issue_high_water, issues.issue_next_cursor, issues.repository_daily_activity,
])
def test_filters_never_parse_json(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for line in plan.splitlines():
        if re.match(r"^[\s:+\-]*(\*\(\d+\)\s*)?Filter ", line):
            assert "parseJson" not in line, line[:300]
