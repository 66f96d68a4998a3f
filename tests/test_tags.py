"""Hashtag extraction, frequencies and vectors, checked against plain-Python restatements."""

from __future__ import annotations

import ast
import json
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import formatted_plan, rows_of, sql_rows
from quarry.functions.posts import _literal_tags
from quarry.operators import tags as tg
from quarry.plans import tags as plans
from quarry.plans import tags_sql

# Made-up archive entities in Python-literal form, including the awkward cases of real exports.
LITERALS = [
    ("{'hashtags': [{'text': 'Rain', 'indices': [1, 5]}, {'text': 'sun'}], 'urls': []}", ["Rain", "sun"]),
    ("{'x': None, 'hashtags': [{'text': 'None'}]}", ["None"]),
    ("{'hashtags': [{'text': \"it's\"}, {'text': 'a\\nb'}, {'text': '\\xe9t\\u00e9'}], 'media': None}",
     ["it's", "a\nb", "été"]),
    ("{'hashtags': [], 'possibly_sensitive': True}", []),
    ("{'hashtags': None}", []),
    ("{'hashtags': [{'text': 5}, 'x', {'text': 'ok'}]}", [None, None, "ok"]),
    ("{'hashtags': [{'text': 'cut", []),
    (None, []),
]


@pytest.mark.parametrize("text,tags", LITERALS)
def test_literal_hashtags(text, tags):
    assert _literal_tags(text) == tags


def test_archive_occurrences_keep_positions(spark):
    rows = [(i, text) for i, (text, _) in enumerate(LITERALS)]
    df = spark.createDataFrame(rows, "post_id long, entities string")
    got = sorted(tuple(r) for r in tg.hashtags_from_archive(df).collect())
    expected = sorted((i, pos, t) for i, (_, tags) in enumerate(LITERALS) for pos, t in enumerate(tags) if t is not None)
    assert got == expected


def python_archive_vector(folder: str, spark, by_count: bool = False):
    rows = spark.read.parquet(f"{folder}/post_archive.parquet").select("post_id", "entities").collect()
    occ = []
    for r in sorted(rows, key=lambda r: r.post_id):
        try:
            v = ast.literal_eval(r.entities) if r.entities is not None else None
        except (ValueError, SyntaxError):
            v = None
        if isinstance(v, dict) and isinstance(v.get("hashtags"), list):
            for pos, h in enumerate(v["hashtags"]):
                if isinstance(h, dict) and isinstance(h.get("text"), str):
                    occ.append((r.post_id, pos, h["text"]))
    counts = Counter(t for _, _, t in occ)
    first = {}
    for p, pos, t in occ:
        first.setdefault(t, (p, pos))
    order = sorted(counts, key=(lambda t: (-counts[t], first[t])) if by_count else (lambda t: first[t]))
    return [(i + 1, t, counts[t]) for i, t in enumerate(order)], occ


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_archive_vector_equals_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    vec, occ = python_archive_vector(path, spark)
    assert sorted(tuple(r) for r in plans.frequency_vector(spark, path).collect()) == vec
    assert plans.hashtags_from_archive(spark, path).count() == len(occ)
    by_count, _ = python_archive_vector(path, spark, by_count=True)
    assert sorted(tuple(r) for r in plans.frequency_vector_by_count(spark, path).collect()) == by_count


def test_point_error_probes(spark, odd):
    vec, _ = python_archive_vector(odd, spark)
    by_tag = {t: (p, f) for p, t, f in vec}
    stats = plans.archive_tag_histogram(spark, odd).collect()
    probes = spark.read.parquet(f"{odd}/tag_probes.parquet").collect()
    got = {r.probe_id: r for r in plans.histogram_point_error(spark, odd).collect()}
    assert set(got) == {p.probe_id for p in probes}
    for p in probes:
        r = got[p.probe_id]
        if p.tag not in by_tag:
            assert r.found is False and r.freq is None and r.bucket is None and r.estimate is None
            continue
        pos, freq = by_tag[p.tag]
        b = next(s for s in stats if s.lo <= pos <= s.hi)
        assert (r.found, r.freq, r.bucket) == (True, freq, b.bucket)
        assert r.abs_error == pytest.approx(abs(freq - b.mean))


def test_range_sse_equals_python(spark, odd):
    vec, _ = python_archive_vector(odd, spark)
    freq = [f for _, _, f in vec]
    n, m = len(freq), min(10, len(freq))
    got = {r.range_no: r for r in plans.range_sse(spark, odd).collect()}
    for k in range(1, m + 1):
        lo, hi = (k - 1) * n // m + 1, k * n // m
        seg = freq[lo - 1:hi]
        mean = Fraction(sum(seg), len(seg))
        assert (got[k].lo, got[k].hi) == (lo, hi)
        assert got[k].sse == float(sum((x - mean) ** 2 for x in seg))


def test_approx_quality_bound(spark, odd):
    r = plans.histogram_approx_quality(spark, odd).collect()[0]
    assert r.exact_sse <= r.approx_sse * (1 + 1e-12) and r.approx_sse <= 2.2 ** 4 * r.exact_sse * (1 + 1e-12)


def test_by_language_sums_to_total(spark, odd):
    per_lang = plans.tag_frequencies_by_language(spark, odd).groupBy("tag").agg(F.sum("freq").alias("f"))
    total = plans.tag_frequencies(spark, odd).select("tag", F.col("freq").alias("f"))
    assert rows_of(per_lang) == rows_of(total)
    hist = plans.voptimal_histogram_by_language(spark, odd)
    assert hist.filter(F.col("lang").isNull()).count() > 0


def test_json_hashtags_match_sql(spark, odd):
    assert rows_of(plans.hashtags_from_json(spark, odd)) == sql_rows(odd, tags_sql.HASHTAGS_FROM_JSON_SQL)


def test_json_types_are_checked(spark):
    payloads = [
        (0, 0, json.dumps({"id": 5, "entities": {"hashtags": [{"text": "A"}, {"text": 3}, {"text": ""}]}})),
        (0, 1, json.dumps({"id": "6", "entities": {"hashtags": [{"text": "B"}]}})),
        (0, 2, '{"id": 7, "entities": {"hashtags": [{"text": "cut'),
        (0, 3, json.dumps({"limit": {"track": 3}})),
        (0, 4, json.dumps({"id": 8, "entities": {"hashtags": None}})),
        (0, 5, '{"id": 9, "entities": {"hashtags": [{"text": "\\u00e9t\\u00e9"}]}}'),
    ]
    df = spark.createDataFrame(payloads, "topic_partition int, msg_offset long, payload string")
    got = sorted(tuple(r) for r in tg.hashtags_from_json(df).collect())
    assert got == [(0, 0, 5, 0, "A"), (0, 0, 5, 2, ""), (0, 5, 9, 0, "été")]


def test_archive_track_filter(spark, odd):
    got = {r.post_id: r for r in plans.archive_track_filter(spark, odd).collect()}
    rules = spark.read.parquet(f"{odd}/track_rules.parquet").collect()
    tracked = {r.rule_value.strip().removeprefix("#").lower() for r in rules if r.kind == "tag"}
    langs = {r.rule_value for r in rules if r.kind == "lang"}
    archive = spark.read.parquet(f"{odd}/post_archive.parquet").collect()
    expected = set()
    for a in archive:
        tags = [t for t in _literal_tags(a.entities) if t is not None]
        if a.lang in langs and any(t.lower() in tracked for t in tags):
            expected.add(a.post_id)
            assert got[a.post_id].tags == tags
    assert set(got) == expected


def test_each_literal_is_parsed_once(spark):
    df = spark.createDataFrame([(1, LITERALS[0][0])], "post_id long, entities string")
    plan = formatted_plan(tg.hashtags_from_archive(df))
    assert plan.count("parseJson(") == 1
