"""Change-topic jobs against direct Python statements of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import pytest

from streamstats.plans import changes
from tests import brute_force as B
from tests.conftest import read_rows, rows_of


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def records(folder):
    return B.distinct_records(read_rows(folder, "change_records"))


def _coord(r):
    return (r["topic"], r["partition"], r["offset"])


def test_bot_classify_and_counts(spark, folder, records):
    got = {_coord(r): r["category"] for r in rows_of(changes.bot_classify(spark, folder))}
    want = {_coord(r): B.label(r["value"]) for r in records}
    assert got == want
    counts = {r["category"]: r["count"] for r in rows_of(changes.bot_counts(spark, folder))}
    assert counts == dict(collections.Counter(want.values()))
    assert sum(counts.values()) == len(records)


def test_site_minute_counts(spark, folder, records):
    got = {(r["window_start"], r["website"]): r["count"] for r in rows_of(changes.site_minute_counts(spark, folder))}
    want = collections.Counter(
        (B.window_start(r["timestamp"], 60).replace(tzinfo=None), B.website(r["value"])) for r in records
    )
    got = {(k[0].replace(tzinfo=None), k[1]): v for k, v in got.items()}
    assert got == dict(want)
    assert sum(got.values()) == len(records)


def test_ten_second_counts(spark, folder, records):
    rows = rows_of(changes.ten_second_counts(spark, folder))
    got = {r["window_start"].replace(tzinfo=None): r["event_count"] for r in rows}
    want = collections.Counter(B.window_start(r["timestamp"], 10).replace(tzinfo=None) for r in records)
    assert got == dict(want)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(seconds=10) for r in rows)


def test_bot_counts_by_site_minute(spark, folder, records):
    rows = rows_of(changes.bot_counts_by_site_minute(spark, folder))
    got = {(r["window_start"].replace(tzinfo=None), r["website"], r["category"]): r["count"] for r in rows}
    want = collections.Counter(
        (B.window_start(r["timestamp"], 60).replace(tzinfo=None), B.website(r["value"]), B.label(r["value"]))
        for r in records
    )
    assert got == dict(want)


def test_top_sites_per_hour(spark, folder, records):
    rows = rows_of(changes.top_sites_per_hour(spark, folder))
    per_hour = collections.defaultdict(collections.Counter)
    for r in records:
        site = B.website(r["value"])
        if site != "parse-error":
            per_hour[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)][site] += 1
    want = set()
    for hour, counter in per_hour.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(hour, i + 1, site, n) for i, (site, n) in enumerate(ranked)}
    assert {(r["hour_start"].replace(tzinfo=None), r["rank"], r["website"], r["count"]) for r in rows} == want


def test_lateness(spark, folder, records):
    flags10 = B.late_flags(records, 10)
    kept = {_coord(r) for r in rows_of(changes.exact_late_drop(spark, folder))}
    assert kept == {k for k, (late, _) in flags10.items() if not late}
    flags60 = B.late_flags(records, 60)
    late = {_coord(r): r["stream_time"].replace(tzinfo=None) for r in rows_of(changes.late_records(spark, folder))}
    want = {k: st.replace(tzinfo=None) for k, (is_late, st) in flags60.items() if is_late}
    assert late == want


def test_documents(spark, folder, records):
    ids = {_coord(r): B.document_id(r["value"]) for r in records}
    got = {_coord(r): r["doc_id"] for r in rows_of(changes.document_id_extract(spark, folder))}
    assert got == {k: v for k, v in ids.items() if v is not B.INVALID and v is not None}
    kept = {_coord(r) for r in rows_of(changes.malformed_document_drop(spark, folder))}
    assert kept == {k for k, v in ids.items() if v is not B.INVALID}
    split = rows_of(changes.dead_letter_split(spark, folder))
    assert len(split) == len(records)
    assert {_coord(r) for r in split if not r["dead"]} == set(got)
    assert all((r["reason"] is None) == (not r["dead"]) for r in split)
    count = rows_of(changes.index_document_counts(spark, folder))
    assert count == [{"index": "changes", "count": len(set(got.values()))}]


def test_repeated_ids_and_accounting(spark, folder, records):
    by_id = collections.defaultdict(list)
    for r in records:
        ident = B.document_id(r["value"])
        if ident is not B.INVALID and ident is not None:
            by_id[ident].append(r["timestamp"])
    want = {k: (len(v), min(v), max(v)) for k, v in by_id.items() if len(v) >= 2}
    got = {r["doc_id"]: (r["records"], r["first_timestamp"], r["last_timestamp"])
           for r in rows_of(changes.repeated_document_ids(spark, folder))}
    assert {k: (n, a.replace(tzinfo=None), b.replace(tzinfo=None)) for k, (n, a, b) in got.items()} == {
        k: (n, a.replace(tzinfo=None), b.replace(tzinfo=None)) for k, (n, a, b) in want.items()
    }
    batches = collections.defaultdict(lambda: [0, 0])
    for r in records:
        ident = B.document_id(r["value"])
        cell = batches[(r["partition"], r["offset"] // 500)]
        cell[0] += 1
        cell[1] += int(ident is not B.INVALID and ident is not None)
    got = {(r["partition"], r["batch"]): (r["received"], r["indexed"], r["skipped"])
           for r in rows_of(changes.ingest_batch_accounting(spark, folder))}
    assert got == {k: (a, b, a - b) for k, (a, b) in batches.items()}


def test_count_changelog(spark, folder, records):
    per_hour = collections.defaultdict(collections.Counter)
    for r in records:
        per_hour[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)][B.label(r["value"])] += 1
    running, want = collections.Counter(), {}
    for hour in sorted(per_hour):
        running.update(per_hour[hour])
        for label in per_hour[hour]:
            want[(hour, label)] = running[label]
    got = {(r["batch_start"].replace(tzinfo=None), r["category"]): r["total"]
           for r in rows_of(changes.count_changelog(spark, folder))}
    assert got == want


def test_replay_dedupe_and_listing(spark, folder, records):
    stored = read_rows(folder, "change_records")
    assert len(rows_of(changes.record_listing(spark, folder))) == len(stored)
    deduped = rows_of(changes.change_replay_dedupe(spark, folder))
    assert sorted(_coord(r) for r in deduped) == sorted(_coord(r) for r in records)


def test_messages_and_key_round_trip(spark, folder):
    counts = {r["category"]: r["count"] for r in rows_of(changes.bot_counts(spark, folder))}
    messages = {r["key"]: r["value"] for r in rows_of(changes.bot_count_messages(spark, folder))}
    assert messages == {k: '{"%s":%d}' % (k, n) for k, n in counts.items()}
    sites = rows_of(changes.site_minute_counts(spark, folder))
    decoded = rows_of(changes.window_key_decode(spark, folder))
    assert {(r["website"], r["window_start"]) for r in decoded} == {(r["website"], r["window_start"]) for r in sites}
    for row in decoded:
        key = bytes.fromhex(row["key_hex"])
        assert key[:-8].decode("utf-8") == row["website"]


def test_mapping_inference(spark, folder, records):
    classes = collections.defaultdict(set)
    docs = collections.Counter()

    def walk(obj, prefix):
        for k, v in obj.items():
            path = f"{prefix}{k}"
            docs[path] += 1
            if v is None:
                classes[path].add(None)
            elif isinstance(v, bool):
                classes[path].add("boolean")
            elif isinstance(v, int):
                classes[path].add("long" if -(2**63) <= v < 2**63 else "double")
            elif isinstance(v, (float, decimal.Decimal)):
                classes[path].add("double")
            elif isinstance(v, str):
                classes[path].add("string")
            elif isinstance(v, list):
                classes[path].add("array")
            else:
                classes[path].add("object")
                walk(v, path + ".")

    for r in records:
        doc = B.strict_object(r["value"])
        if doc is not B.INVALID:
            walk(doc, "")
    want = {}
    for path, seen in classes.items():
        kinds = seen - {None}
        if not kinds:
            kind = "null"
        elif len(kinds) == 1:
            kind = next(iter(kinds))
        elif kinds == {"long", "double"}:
            kind = "double"
        else:
            kind = "mixed"
        want[path] = (kind, docs[path])
    got = {r["field"]: (r["type"], r["docs"]) for r in rows_of(changes.mapping_inference(spark, folder))}
    assert got == want


def test_mapping_inference_ignores_stored_copies(spark, folder):
    from streamstats.operators.documents import infer_mapping
    from streamstats.sources.tables import read_table

    table = read_table(spark, folder, "change_records")
    doubled = {r["field"]: (r["type"], r["docs"]) for r in rows_of(infer_mapping(table.union(table)))}
    deep = {r["field"]: (r["type"], r["docs"]) for r in rows_of(infer_mapping(table))}
    assert doubled == deep


def test_late_share(spark, folder, records):
    flags = B.late_flags(records, 60)
    cells = collections.defaultdict(lambda: [0, 0])
    for r in records:
        key = (r["topic"], r["partition"], r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None))
        cells[key][0] += 1
        cells[key][1] += int(flags[(r["topic"], r["partition"], r["offset"])][0])
    got = {(r["topic"], r["partition"], r["hour_start"].replace(tzinfo=None)): (r["records"], r["late"], r["late_share"])
           for r in rows_of(changes.late_share_by_partition_hour(spark, folder))}
    assert got == {k: (n, late, late / n) for k, (n, late) in cells.items()}
