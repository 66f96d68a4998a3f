"""Source mixes against targets worked out one source at a time."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from made_texts import DOC_SCHEMA, prose
from quarry.llm import jobs, mixing


def targets(sizes: dict) -> dict:
    """Share all words by weight; reshare what is above three times a source's words until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = left / max(1, sum(weight[s] for s in names if s not in full))
        above = {s for s in names if s not in full and weight[s] * level > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= above


def check(rows: list, longest: dict) -> None:
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert target == pytest.approx(targets(sizes))
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.taken >= r.size * min(3, int(target[r.source] // max(1, sizes[r.source]) + 1e-9))  # whole epochs come first
    for s, words in taken.items():
        assert abs(words - target[s]) <= longest[s] / 2 + 1e-6


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), "en", "big" if i % 3 else f"s{i % 11}", 0) for i in range(600)]
    rows += [(1000, None, None, None, 0), (1001, "", "en", "", 0), (1002, " \n", "en", "blank", 0), (1003, prose(1, 3000), "en", None, 0)]
    rows += [(5, "a b c", "en", "big", 0)] * 4 + [(None, "x" * 5000, None, "s1", 0)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(6).withColumn("target", F.lit("clash")).withColumn("name", F.lit(1))


def test_targets_and_choices(docs):
    rows = mixing.mix(docs, keep=["doc_id", "source", "target"]).collect()
    longest: dict = defaultdict(int)
    for r in rows:
        longest[r.source] = max(longest[r.source], r.size)
    assert len(rows) == docs.count()
    check(rows, longest)
    assert sorted(rows, key=repr) == sorted(mixing.mix(docs.repartition(3), keep=["doc_id", "source", "target"]).collect(), key=repr)


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.lit("s").alias("source"))
    docs = docs.unionByName(docs.withColumn("source", F.lit("t")))
    rows = mixing.mix(docs, keep=["doc_id", "source"], quality=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)).filter("source = 's'").collect()
    even = sum(r.taken for r in rows if r.doc_id % 2 == 0)
    assert even > 1.3 * (sum(r.taken for r in rows) - even)


def test_mix_repeats_texts(spark):
    docs = spark.createDataFrame([(0, "one two", "a"), (1, "three", "b"), (2, "four", "b"), (3, " ", "c")], "doc_id long, text string, source string")
    copies = mixing.repeated(mixing.mix(docs, keep=["doc_id", "text"]))
    assert copies.count() == mixing.mix(docs).agg(F.sum(F.try_divide("taken", "size"))).first()[0]
    assert "text" in copies.columns


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, None, None, None, None)], DOC_SCHEMA)).collect()[0][1:] == (0, 0, 0.0, 0)


def test_text_quality(spark):
    rows = spark.createDataFrame([("plain words",), ("a\na\na\na",), ("%$#@ 123 %%%",), ("",), (None,)], "text string")
    plain, repeated, signs, empty, null = (r[0] for r in rows.select(mixing.text_quality(F.col("text"))).collect())
    assert plain == 1 and repeated == 0.25 and signs < 0.3 and empty == null == mixing.LEAST_QUALITY


def test_job_returns_every_document(spark, small):
    rows = jobs.document_mix(spark, small)
    assert rows.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert rows.count() == jobs.read_documents(spark, small).count()
