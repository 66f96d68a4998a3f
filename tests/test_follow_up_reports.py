"""Reports that look behind others, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import activity, dedup, evaluation, tags
from quarry.plans import dedup as dedup_jobs
from quarry.sources.tables import ACTIVITY_SCHEMA, PAIRS_SCHEMA


def at(day, hour=0):
    return dt.datetime(2011, 1, day, hour)


@pytest.fixture(scope="module")
def log(spark):
    rows = [(1, "kai", "opened", at(1)), (1, "kai", "discussed", at(2)), (1, "kai", "discussed", at(2)), (1, None, "discussed", at(2, 5)),
            (1, "mo", "merged", at(3, 12)), (1, "mo", "merged", at(5)), (2, "Kai", "discussed", at(2)), (2, None, "Merged", at(9)),
            (None, "kai", "opened", at(8)), (3, "mo", "merged", at(1)), (3, "mo", "opened", at(2))]
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def test_leaders_by_day_keep_ties(log):
    assert sorted(map(tuple, activity.leaders_by_day(log).collect())) == [(dt.date(2011, 1, 2), "kai", 2)]


def test_author_profile(log):
    rows = {(r.author, r.event): (r.n, r.first_day.day, r.last_day.day) for r in activity.author_profile(log).collect()}
    assert rows == {("kai", "opened"): (2, 1, 8), ("kai", "discussed"): (2, 1, 8), (None, "discussed"): (1, 2, 9), (None, "Merged"): (1, 2, 9),
                    ("mo", "merged"): (3, 1, 5), ("mo", "opened"): (1, 1, 5), ("Kai", "discussed"): (1, 2, 2)}


def test_lifecycles(log):
    rows = sorted(map(tuple, activity.lifecycles(log).collect()))
    assert rows == [(1, at(1), at(3, 12), 2.5 * 86400, 3, 2), (2, None, None, None, 1, 1), (3, at(2), at(1), -86400.0, 0, 1)]


def test_case_variants(spark):
    occurrences = spark.createDataFrame([(t,) for t in ["Rain", "rain", "rain", "ÉTÉ", "été", "ete", "sun", "sun"]], "tag string")
    assert sorted(map(tuple, tags.case_variants(occurrences).collect())) == [
        ("rain", "Rain", 1, 3), ("rain", "rain", 2, 3), ("été", "ÉTÉ", 1, 2), ("été", "été", 1, 2)]


def pairs_of(spark, rows):
    return spark.createDataFrame([(i, a, b, "x", "y", label) for i, (a, b, label) in enumerate(rows)], PAIRS_SCHEMA)


def test_label_conflicts(spark):
    pairs = pairs_of(spark, [(5, 6, 1), (7, 6, 1), (7, 5, 0), (6, 5, 0), (8, 8, 0), (8, 9, 0), (9, 9, 1)])
    assert sorted(map(tuple, dedup.label_conflicts(pairs).collect())) == [
        (2, 7, 5, 5, 3, False), (3, 6, 5, 5, 3, True), (4, 8, 8, 8, 1, False)]


def test_collision_curve(spark):
    scored = spark.createDataFrame([(3, 10, 0), (3, 10, 1), (4, 4, 1), (0, 0, 0), (0, 5, 0)], "common int, together int, predicted int")
    rows = {r.decile: (r.n_pairs, r.n_predicted, r.share, r.expected) for r in evaluation.collision_curve(scored).collect()}
    assert rows == {0: (1, 0, 0.0, 0.0), 3: (2, 1, 0.5, pytest.approx(1 - (1 - 0.3 ** 6) ** 5)), 9: (1, 1, 1.0, 1.0)}


def test_repeated_questions_form_groups(spark, tmp_path):
    texts = ["how do planes fly so high"] * 300 + ["how do PLANES fly, so high?", "why is water wet today", "why is water wet today", "the of"]
    rows = [(i, i, i + 1000, t, t if i < 302 else None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, PAIRS_SCHEMA).write.parquet(f"{tmp_path}/question_pairs.parquet")
    sizes = dedup_jobs.duplicate_group_sizes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, sizes)) == [(3, 1, 3, 301), (602, 1, 602, 0)]
