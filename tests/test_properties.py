"""Property checks: the JSON rules against their direct Python statements on
generated payloads, and results that do not depend on partition counts."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.plans import changes
from streamstats.session import configure
from tests import brute_force as B
from tests.conftest import rows_of

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.sampled_from([0.5, 1.5, -2.25, 1e3]), st.sampled_from(["true", " true ", "TRUE", "yes", "", "a.example", "x y"]),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["id", "v", "bot"]), inner, max_size=3)), max_leaves=6)


@st.composite
def payloads(draw):
    doc = {}
    if draw(st.booleans()):
        doc["bot"] = draw(values)
    if draw(st.booleans()):
        doc["server_name"] = draw(values)
    if draw(st.booleans()):
        doc["meta"] = draw(st.one_of(values, st.fixed_dictionaries({"id": values})))
    text = json.dumps(doc)
    shape = draw(st.sampled_from(["plain", "spaced", "trailing", "truncated", "array", "scalar", "quoted"]))
    if shape == "spaced":
        return f"  {text}\n"
    if shape == "trailing":
        return text + " trailing"
    if shape == "truncated":
        return text[: max(1, len(text) // 2)]
    if shape == "array":
        return json.dumps([doc])
    if shape == "scalar":
        return json.dumps(draw(scalars))
    if shape == "quoted":
        return text.replace('"', "'")
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_rules_match_direct_statements(spark, texts):
    configure(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    doc = J.parse_document(F.col("v"))
    got = df.select("i", J.bot_label(F.col("v")).alias("b"), J.website(F.col("v")).alias("w"),
                    doc.isNotNull().alias("d"), J.document_id(doc, F.col("v")).alias("id")).collect()
    for row in sorted(got):
        text = texts[row["i"]]
        assert row["b"] == B.label(text), text
        assert row["w"] == B.website(text), text
        ident = B.document_id(text)
        assert row["d"] == (ident is not B.INVALID), text
        assert row["id"] == (None if ident is B.INVALID else ident), text


def test_results_do_not_depend_on_partition_counts(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(map(str, rows_of(changes.bot_counts(spark, odd_dir)))),
                sorted(map(str, rows_of(changes.site_minute_counts(spark, odd_dir)))),
                sorted(map(str, rows_of(changes.exact_late_drop(spark, odd_dir, 10, )))),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_counts_sum_to_records(spark, odd_dir):
    records = len(B.distinct_records(__import__("tests.conftest", fromlist=["read_rows"]).read_rows(odd_dir, "change_records")))
    assert sum(r["count"] for r in rows_of(changes.bot_counts(spark, odd_dir))) == records
    assert sum(r["count"] for r in rows_of(changes.site_minute_counts(spark, odd_dir))) == records
    assert sum(r["event_count"] for r in rows_of(changes.ten_second_counts(spark, odd_dir))) == records
