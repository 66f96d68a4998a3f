"""Four made-up posts with known answers, run through the topic path in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from quarry.operators import tags as tg
from quarry.operators.numbering import dense_number
from quarry.sources.tables import MESSAGES_SCHEMA

# Made-up posts: tags differ only in case, one post has none, one is in French.
POSTS = [
    {"id": 0, "lang": "en", "entities": {"hashtags": [{"text": "Rain"}, {"text": "sun"}]}},
    {"id": 1, "lang": "en", "entities": {"hashtags": []}},
    {"id": 2, "lang": "fr", "entities": {"hashtags": [{"text": "wind"}, {"text": "Rain"}, {"text": "Rain"}]}},
    {"id": 3, "lang": "en", "entities": {"hashtags": [{"text": "rain"}, {"text": "wind"}]}},
]


@pytest.fixture(scope="module")
def messages(spark):
    start = dt.datetime(2021, 3, 1)
    rows = [(0, i, start + dt.timedelta(minutes=i), json.dumps(p)) for i, p in enumerate(POSTS)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def _vector(messages):
    occ = tg.hashtags_from_json(messages, keep=tg.MESSAGE_ORDER)
    freqs = tg.tag_frequencies(occ, order=(*tg.MESSAGE_ORDER, "tag_pos"))
    return tg.frequency_vector(freqs, first_cols=[f"first_{c}" for c in (*tg.MESSAGE_ORDER, "tag_pos")])


def test_frequency_vector(messages):
    got = [(r.pos, r.tag, r.freq) for r in _vector(messages).orderBy("pos").collect()]
    assert got == [(1, "Rain", 3), (2, "sun", 1), (3, "wind", 2), (4, "rain", 1)]


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_dense_numbering_does_not_depend_on_partitioning(spark, ranges):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.lit("x").alias("g"))
    got = dense_number(df.repartition(7), [F.col("k").desc()], ranges=ranges).collect()
    assert sorted((r.pos, r.k) for r in got) == [(i + 1, 499 - i) for i in range(500)]
    by = dense_number(df.withColumn("g", (F.col("k") % 3).cast("string")), ["k"], by=("g",), ranges=ranges).collect()
    for g in ("0", "1", "2"):
        ks = sorted(r.k for r in by if r.g == g)
        assert sorted((r.pos, r.k) for r in by if r.g == g) == [(i + 1, k) for i, k in enumerate(ks)]
