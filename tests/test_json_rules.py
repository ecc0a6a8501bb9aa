"""Edge cases of the JSON typing rules, hand-written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamstats.functions import json as J
from streamstats.session import configure

BOT_CASES = [
    ('{"bot":true}', "bot"),
    ('{"bot":"true"}', "bot"),
    ('{"bot":" true "}', "bot"),
    ('{"bot":1}', "bot"),
    ('{"bot":-7}', "bot"),
    ('{"bot":true} x', "bot"),
    ('{"bot":false,"bot":true}', "bot"),
    ('{"bot":false}', "non-bot"),
    ('{"bot":"TRUE"}', "non-bot"),
    ('{"bot":"yes"}', "non-bot"),
    ('{"bot":0}', "non-bot"),
    ('{"bot":1.5}', "non-bot"),
    ('{"bot":1.0}', "non-bot"),
    ('{"bot":null}', "non-bot"),
    ('{"bot":{"a":1}}', "non-bot"),
    ('{"bot":[true]}', "non-bot"),
    ('{"Bot":true}', "parse-error"),
    ('{"x":{"bot":true}}', "parse-error"),
    ('{"bot":tr', "parse-error"),
    ("{'bot':true}", "parse-error"),
    ("{}", "parse-error"),
    ("[]", "parse-error"),
    ('"text"', "parse-error"),
    ("42", "parse-error"),
    ("null", "parse-error"),
    ("", "parse-error"),
    (None, "parse-error"),
]

SITE_CASES = [
    ('{"server_name":"a.example"}', "a.example"),
    ('{"server_name":" A.Example "}', " A.Example "),
    ('{"server_name":""}', ""),
    ('{"server_name":42}', "42"),
    ('{"server_name":true}', "true"),
    ('{"server_name":null}', "null"),
    ('{"server_name":["x"]}', ""),
    ('{"server_name":{"a":1}}', ""),
    ('{"other":1}', "parse-error"),
    ('[{"server_name":"a"}]', "parse-error"),
    ('{"server_name":"a"', "parse-error"),
    (None, "parse-error"),
]

DOCUMENT_CASES = [
    ('{"meta":{"id":"abc"}}', True, "abc"),
    (' {"meta":{"id":" Abc "}}\n', True, " Abc "),
    ('{"meta":{"id":12345}}', True, "12345"),
    ('{"meta":{"id":true}}', True, "true"),
    ('{"meta":{"id":""}}', True, None),
    ('{"meta":{"id":null}}', True, None),
    ('{"meta":{"id":{"v":1}}}', True, None),
    ('{"meta":{"id":["a"]}}', True, None),
    ('{"meta":{}}', True, None),
    ('{"meta":"x"}', True, None),
    ('{"a":1,"a":2}', True, None),
    ('{"meta":{"id":"a"}} trailing', False, None),
    ('{"meta":{"id":"a"}}}', False, None),
    ('{"meta":{"id":"a"}},{"b":2}', False, None),
    ('{"meta":{"id":"a"}}]', False, None),
    ('[{"meta":{"id":"a"}}]', False, None),
    ('{"meta":{"id":"a"}', False, None),
    ('"text"', False, None),
    ("", False, None),
    (None, False, None),
]


def _evaluate(spark, values, column):
    configure(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", column).collect())]


def test_bot_labels(spark):
    got = _evaluate(spark, [v for v, _ in BOT_CASES], J.bot_label(F.col("v")))
    assert got == [label for _, label in BOT_CASES]


def test_websites(spark):
    got = _evaluate(spark, [v for v, _ in SITE_CASES], J.website(F.col("v")))
    assert got == [site for _, site in SITE_CASES]


@pytest.mark.parametrize("column", ["is_doc", "doc_id"])
def test_documents_and_ids(spark, column):
    doc = J.parse_document(F.col("v"))
    expr = doc.isNotNull() if column == "is_doc" else J.document_id(doc, F.col("v"))
    got = _evaluate(spark, [v for v, _, _ in DOCUMENT_CASES], expr)
    want = [d for _, d, _ in DOCUMENT_CASES] if column == "is_doc" else [i for _, _, i in DOCUMENT_CASES]
    assert got == want
