"""Sources and sinks: exact round trips through CSV, JSON collections, file ingest and an in-process database."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from helpers import rows_of
from quarry.operators.selection import first_rows
from quarry.plans import collections
from quarry.sources.tables import  PAIRS_SCHEMA

# Made-up archive rows with the text shapes a CSV export must survive.
ARCHIVE = [
    (1, dt.datetime(2021, 3, 1, 0, 0, 1), "en", 'say "hi", then\nleave\t#Tag', "{'hashtags': [{'text': 'Tag'}]}"),
    (2, dt.datetime(2021, 3, 2, 12, 30), None, None, None),
    (3, dt.datetime(2021, 3, 3), "", "", ""),
    (4, dt.datetime(2021, 3, 4), "hi", "ऊढज 汉字 été  double  spaces ", "{'x': None, 'hashtags': [{'text': 'None'}]}"),
    (5, dt.datetime(2021, 3, 5), "fr", "a,b,,c\r\nline", "{'hashtags': [{'text': \"it's\"}]}"),
]


# Made-up deliveries: a null id, a null time, a bad time, blanks and case kept, a repeated row.
DELIVERY_1 = "1,ann,opened,2010-12-27 09:00:00.000001\n,bob,discussed,2010-12-28 10:00:00\n1,ann,opened,2010-12-27 09:00:00.000001\n"
DELIVERY_2 = "2, Bob ,Opened ,2011-01-01 00:00:00\n3,,merged,\n4,cy,merged,not a time\n5,dee,closed,2011-12-31 23:59:59.999999\n"


def test_collection_load_replaces_contents(spark, odd, tmp_path):
    target = str(tmp_path / "coll")
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(f"{odd}/question_pairs.parquet")
    collections.load_pairs_collection(spark, pairs.limit(10), target)
    back = collections.load_pairs_collection(spark, pairs, target)
    assert rows_of(back) == rows_of(pairs)


@pytest.mark.parametrize("limit", [0, 1, 40, 399, 400, 401, 410, 412, 500])
def test_first_rows_with_a_hot_value_and_nulls(spark, limit):
    # a value with most of the rows, rarer ones around it, and nulls
    rows = [(5, i) for i in range(360)] + [(i % 5, i) for i in range(20)] + [(100 + i, i) for i in range(30)] + [(None, i) for i in range(5)]
    found = first_rows(spark.createDataFrame(rows, "k int, v int").repartition(5), "k", limit).collect()
    assert sorted(r.k if r.k is not None else 999 for r in found) == sorted(k if k is not None else 999 for k, _ in rows)[:limit]
    assert len({tuple(r) for r in found}) == len(found)


def test_library_names_no_data_folder():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "quarry")
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    assert "testdata" not in fh.read(), name
