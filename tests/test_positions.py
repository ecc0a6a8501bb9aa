"""Consumer positions, resumption, lag, routing and audits against direct Python statements."""

from __future__ import annotations

import collections

from streamstats.plans import positions
from tests import brute_force as B
from tests.conftest import read_rows, rows_of

TABLES = {"site.changes": "change_records", "posts.tracked": "post_records"}


def _positions(folder):
    latest = {}
    for c in read_rows(folder, "offset_commits"):
        k = (c["group_id"], c["topic"], c["partition"])
        rank = (c["committed_at"].replace(tzinfo=None), c["committed_offset"])
        latest[k] = max(latest.get(k, rank), rank)
    return latest


def test_committed_positions(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        got = {(r["group_id"], r["topic"], r["partition"]): (r["committed_at"], r["committed_offset"])
               for r in rows_of(positions.committed_positions(spark, folder))}
        assert got == _positions(folder)


def test_resume_and_lag(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        pos = _positions(folder)
        records = {t: B.distinct_records(read_rows(folder, table)) for t, table in TABLES.items()}
        mine = {k[2]: v[1] for k, v in pos.items() if k[0] == "index-writer" and k[1] == "site.changes"}
        want = {(r["partition"], r["offset"]) for r in records["site.changes"]
                if r["partition"] not in mine or r["offset"] >= mine[r["partition"]]}
        got = {(r["partition"], r["offset"]) for r in rows_of(positions.resume_after_commits(spark, folder))}
        assert got == want
        lag = {(r["group_id"], r["topic"], r["partition"]): (r["position"], r["end_offset"], r["unread"])
               for r in rows_of(positions.consumer_lag(spark, folder))}
        want = {}
        for (g, t, p), (_, position) in pos.items():
            offsets = [r["offset"] for r in records.get(t, []) if r["partition"] == p]
            want[(g, t, p)] = (position, max(offsets) + 1 if offsets else None, sum(o >= position for o in offsets))
        assert lag == want


def test_routing_and_audit(spark, small_dir):
    routed = rows_of(positions.index_routing(spark, small_dir))
    records = {t: B.distinct_records(read_rows(small_dir, table)) for t, table in TABLES.items()}
    assert len(routed) == sum(len(v) for v in records.values())
    assert all(r["index"] == ("changes" if r["topic"] == "site.changes" else r["topic"]) for r in routed)
    audit = {(r["topic"], r["partition"]): r for r in rows_of(positions.delivery_audit(spark, small_dir))}
    for t, table in TABLES.items():
        parts = collections.defaultdict(list)
        for r in read_rows(small_dir, table):
            parts[r["partition"]].append(r)
        for p, rows in parts.items():
            row = audit[(t, p)]
            assert row["stored_rows"] == len(rows)
            assert row["records"] == len({r["offset"] for r in rows})
            assert (row["first_offset"], row["last_offset"]) == (min(r["offset"] for r in rows), max(r["offset"] for r in rows))
            assert row["keys"] == len({r["key"] for r in rows if r["key"] is not None})


def test_lag_with_small_blocks_matches(spark, small_dir):
    from streamstats.operators.positions import consumer_lag
    from streamstats.sources.tables import read_table

    commits = read_table(spark, small_dir, "offset_commits")
    stored = read_table(spark, small_dir, "change_records").select("topic", "partition", "offset").unionByName(
        read_table(spark, small_dir, "post_records").select("topic", "partition", "offset"))
    coarse = sorted(map(str, rows_of(consumer_lag(commits, stored))))
    fine = sorted(map(str, rows_of(consumer_lag(commits, stored, block=7))))
    assert coarse == fine
