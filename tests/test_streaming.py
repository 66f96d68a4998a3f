"""Streaming jobs: results must not depend on micro-batch sizes or on a restart from the checkpoint."""

from __future__ import annotations

import json
import os
import shutil
from fractions import Fraction

import pytest
from quarry.operators.lookup import as_of
from quarry.sources.tables import read_messages

import numpy as np


def _topic_folder(spark, folder: str, target: str, files: int) -> list[str]:
    """Write the messages as ``files`` parquet files in offset order; returns the file names.

    The file stream source takes files in modification-time order, so the files get increasing
    times in offset order, as records of one topic partition arrive.
    """
    msgs = read_messages(spark, folder)
    msgs.repartitionByRange(files, "topic_partition", "msg_offset").write.mode("overwrite").parquet(target)
    names = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(target, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return names


@pytest.fixture(scope="module")
def topic_dir(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("topic") / "messages")
    _topic_folder(spark, odd, target, 5)
    return target


def _tags(payload):
    try:
        v = json.loads(payload)
    except (ValueError, TypeError):
        return []
    if isinstance(v, dict) and isinstance(v.get("id"), int) and not isinstance(v.get("id"), bool):
        ent = v.get("entities")
        hs = ent.get("hashtags") if isinstance(ent, dict) else None
        if isinstance(hs, list):
            return [h["text"] for h in hs if isinstance(h, dict) and isinstance(h.get("text"), str)]
    return []


def _python_messages(spark, odd):
    rows = read_messages(spark, odd).collect()
    rows.sort(key=lambda r: (r.received_at, r.topic_partition, r.msg_offset))
    return [(r, _tags(r.payload)) for r in rows]


def _is_post(payload):
    try:
        v = json.loads(payload)
    except (ValueError, TypeError):
        return False
    return isinstance(v, dict) and isinstance(v.get("id"), int) and not isinstance(v.get("id"), bool)


def _sse(freq, lo, hi):
    seg = freq[lo - 1:hi]
    m = Fraction(sum(seg), len(seg))
    return sum((x - m) ** 2 for x in seg)


def test_as_of_carries_the_last_change_forward(spark):
    changes = spark.createDataFrame([("a", 2, 10), ("a", 5, 20), ("b", 1, None)], "k string, t int, v int")
    asked = spark.createDataFrame([("a", t) for t in (1, 2, 4, 5, 9, 9)] + [("b", 3), ("c", 3)], "k string, t int")
    assert sorted(map(tuple, as_of(asked, changes, "k", "t", ["v"]).collect())) == [
        ("a", 1, None), ("a", 2, 10), ("a", 4, 10), ("a", 5, 20), ("a", 9, 20), ("a", 9, 20), ("b", 3, None), ("c", 3, None)]
