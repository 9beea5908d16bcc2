"""Landing areas with one document per file, and reply bodies that bend JSON's rules."""

import datetime as dt
import os
import tempfile

import pytest
from macrolake.operators.responses import decode_bodies, describe_bodies
from macrolake.schemas import CAPTURE

NOON = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)


def key(name, day="2024/03/01"):
    return f"raw/indicators/{day}/{name}.json"


def fresh():
    return tempfile.mkdtemp(prefix="macrolake-test-")


@pytest.fixture
def captures(spark):
    """Made-up documents with odd text, null and empty lists, and two versions of one key."""
    odd = [("", None, " 2024-01-01 ", 'quote " \\ \n   数据 \U0001f600'), None]
    rows = [
        (1, "A_B", " name ", NOON.date(), NOON, 2, odd, key("A_B_2024-03-01"), NOON),
        (2, "A", None, NOON.date(), NOON, None, None, key("A 100%+ä#_2024-03-01"), NOON),
        (3, "C", "old", NOON.date(), NOON, 0, [], key("C", "2024/03/02"), NOON),
        (4, "C", "new", NOON.date(), NOON, 0, [], key("C", "2024/03/02"), NOON),
        (5, "D", "summary", NOON.date(), NOON, 0, [], key("pipeline_summary_2024-03-01"), NOON),
    ]
    return spark.createDataFrame(rows, CAPTURE)


# Made-up reply bodies: whether they parse, hold a list, its length, least and greatest date, missing values.
BODIES = [
    ('{"a": 1, "a": 2}', True, False, 0, None, None, 0),
    ('{"observations": [1], "observations": [{"date": "z", "date": "y", "value": "."}]}', True, True, 1, "y", "y", 1),
    ('{"observations": [1, null, {"date": "2020", "value": 3}]}', True, True, 3, "2020", "2020", 2),
    ('{"observations": "[1]"}', True, False, 0, None, None, 0),
    ('{"observations": {"date": "x"}}', True, False, 0, None, None, 0),
    ('{"observations": null}', True, False, 0, None, None, 0),
    ('{"observations": []} ', True, True, 0, None, None, 0),
    ('{"a": 1}]x', False, False, None, None, None, None),
    ("{'a': 1}", False, False, None, None, None, None),
    ('{"a": NaN}', False, False, None, None, None, None),
    ("<html>", False, False, None, None, None, None),
]


def test_reply_bodies(spark):
    replies = spark.createDataFrame([(i, "S", b[0]) for i, b in enumerate(BODIES)], "response_id long, series_id string, body string")
    found = describe_bodies(decode_bodies(replies)).orderBy("response_id").collect()
    assert [tuple(r)[2:] for r in found] == [b[1:] for b in BODIES]
