"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from streamstats.plans import changes, issues, positions
from streamstats.plans.sql import BY_JOB
from tests.conftest import rows_of

JOBS = {
    "committed_positions": positions.committed_positions,
    "consumer_lag": positions.consumer_lag,
    "delivery_audit": positions.delivery_audit,
    "ten_second_counts": changes.ten_second_counts,
    "change_replay_dedupe": changes.change_replay_dedupe,
    "record_listing": changes.record_listing,
    "index_routing": positions.index_routing,
    "resume_after_commits": positions.resume_after_commits,
    "issue_rate_limit_waits": issues.issue_rate_limit_waits,
}


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("change_records", "post_records", "offset_commits", "issue_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [dict(zip(cols, row)) for row in result.fetchall()]


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd", "sf0.1"])
def test_job_matches_sql(spark, data_root, name, which):
    folder = os.path.join(data_root, {"small": "sf0.001", "odd": "odd", "sf0.1": "sf0.1"}[which])
    cols, want = _duck(folder, BY_JOB[name])
    got = rows_of(JOBS[name](spark, folder))
    assert sorted(([_norm(r[c]) for c in cols] for r in got), key=lambda x: str(x)) == sorted(
        ([_norm(r[c]) for c in cols] for r in want), key=lambda x: str(x))
