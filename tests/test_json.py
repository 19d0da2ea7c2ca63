"""Payloads that are almost JSON, and values whose text has to survive; all made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlens.operators import events
from feedlens.schemas import ENVELOPE

NOON = dt.datetime(2026, 3, 2, 12)

#: Text of the field ``title`` as it is written, and as it has to come back.
VALUES = {
    '"plain"': "plain", '"1.50"': "1.50", "1.50": "1.50", "1e3": "1e3", "-0.0": "-0.0", "1E+2": "1E+2", "42": "42",
    "123456789012345678901234567890.10": "123456789012345678901234567890.10", "true": "true", "null": None,
    '{"z":1.50,"a":[1e3,"2.50",-7]}': '{"z":1.50,"a":[1e3,"2.50",-7]}', "[]": "[]",
    '"say \\"12\\", then: 3.10"': 'say "12", then: 3.10', '"' + 'long \\\\ 7.70, ' * 5000 + '"': "long \\ 7.70, " * 5000,
    '"\\u00e9 1.0"': "é 1.0"}

#: Payloads that are no single JSON object.
BROKEN = ['{"article_id":"u"},0] junk', '{"article_id":"u"} junk', '{"article_id":"u"}{}', '{"article_id":"u"},1',
          "{'article_id':'u'}", '{"article_id":NaN}', '{"article_id":"u"', '[{"article_id":"u"}]', "", " ", "7", "null",
          '{"article_id":"u"}]', '1],[{"article_id":"u"}']


def log(spark, payloads):
    rows = [(None, None if x is None else x.encode(), "articles", 0, k, NOON + dt.timedelta(minutes=k), 0)
            for k, x in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_schema_drift_matches_a_direct_count(spark):
    payloads = ['{"provider":"p","title":"a","Title":1,"extra":{"k":[1]}}', '{"provider":"p","title":null,"extra":[1]}',
                '{"provider":"p","title":"b","extra":true,"tweet_id":1e2}', '{"provider":1.50,"title":"c"}', '{"title":"d"}',
                '{"provider":null,"title":"d"}', "{}", None, *BROKEN]
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array",
             type(None): "null"}
    expected = {}
    for k, text in enumerate(payloads[:7]):
        row = json.loads(text)
        provider = "1.50" if row.get("provider") == 1.5 else row.get("provider")
        for field, value in row.items():
            expected.setdefault((provider, field, kinds[type(value)]), []).append(NOON + dt.timedelta(minutes=k))
    got = {tuple(row)[:3]: tuple(row)[3:] for row in events.schema_drift(log(spark, payloads)).collect()}
    assert got == {k: (len(x), min(x), max(x), k[1] in events.EVENT_FIELDS) for k, x in expected.items()}


@pytest.mark.parametrize("text", ["{" * 3000, '{"a":' * 3000 + "1" + "}" * 3000])
def test_deep_nesting_is_no_error(spark, text):
    assert events.parsed_messages(log(spark, [text])).count() == 1
