"""Text preparation, MinHash/LSH and scoring: hand-made pairs, hash check values, SQL statements."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from helpers import formatted_plan, rows_of, sql_rows
from quarry.functions.text import ENGLISH_STOP_WORDS
from quarry.operators import dedup as dd
from quarry.operators import evaluation as ev
from quarry.operators import text as tx
from quarry.plans import dedup as plans
from quarry.plans import dedup_sql as sqls
from quarry.sources.tables import PAIRS_SCHEMA

# Made-up question pairs: a doubled space, disjoint texts, ids out of sequence and a question made
# only of stop words.
PAIRS = [
    (0, 1, 2, "How do I learn Spark fast?", "how do i learn spark  FAST", 1),
    (1, 3, 4, "Best pizza in Rome?", "Cheap flights to Oslo?", 0),
    (2, 5, 6, "Best pizza in Rome!", "Cheap flights to Oslo", 1),
    (3, 70, 80, "Learn Spark 3", "Learn Spark 4", 0),
    (4, 9, 10, "What is it?", "Who are you?", 0),
]


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, PAIRS_SCHEMA)


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_vocabulary_order(pairs):
    vocab = [r["term"] for r in tx.vocabulary(pairs).orderBy("term_index").collect()]
    assert vocab == ["learn", "spark", "best", "cheap", "fast", "flights", "oslo", "pizza", "rome"]


def test_predictions_and_metrics(pairs):
    sigs = plans.signatures_of(pairs)
    preds = dict((r["pair_id"], r["predicted"]) for r in dd.pair_predictions(pairs, sigs).collect())
    assert preds == {0: 1, 1: 0, 2: 0, 3: 1, 4: 0}
    scored = pairs.select("pair_id", F.col("is_duplicate").alias("actual")).join(
        dd.pair_predictions(pairs, sigs), "pair_id")
    m = ev.classification_metrics(scored).collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn) == (1, 1, 1, 2)
    assert (m.precision, m.recall, m.accuracy) == (0.5, 0.5, 0.6)
    cells = {(r.predicted, r.actual): r.n for r in ev.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 1, (1, 0): 1, (0, 1): 1, (0, 0): 2}


def test_all_stop_word_question_has_no_signature(pairs):
    ids = {r["doc_id"] for r in plans.signatures_of(pairs).collect()}
    assert 9 not in ids and 10 not in ids and 1 in ids


def test_empty_denominators_give_null(spark):
    empty = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    m = ev.classification_metrics(empty).collect()[0]
    assert m.precision is None and m.recall is None and m.accuracy == 1.0


def test_tokenize_drops_empty_tokens_and_nulls(spark):
    df = spark.createDataFrame([("  a\tb\x0bc  ",), (None,), ("",), ("9 ?!",)], "t string")
    from quarry.functions import text as tf
    got = [r[0] for r in df.select(tf.tokenize(tf.normalize(F.col("t")))).collect()]
    assert got == [["a", "b", "c"], [], [], []]


def brute_candidates(bands_rows):
    groups = {}
    for doc, band, key in bands_rows:
        groups.setdefault((band, key), []).append(doc)
    out = {}
    for (_, _), docs in groups.items():
        for a, b in itertools.combinations(sorted(docs), 2):
            out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_candidate_pairs_split_hot_buckets(spark):
    # one bucket of 40 members in band 0 (split into chunks of 8) and small buckets in band 1
    rows = [(d, 0, "hot") for d in range(40)] + [(d, 1, f"k{d % 7}") for d in range(40)] + [(99, 0, "solo")]
    bands = spark.createDataFrame(rows, "doc_id long, band_no int, band_key string")
    got = {(r.id1, r.id2): r.n_bands for r in dd.candidate_pairs(bands, chunk=8).collect()}
    assert got == brute_candidates(rows)


def test_no_cartesian_product_in_candidate_pairs(spark, small):
    plan = formatted_plan(plans.lsh_candidate_pairs(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_in_detection_plan(spark, small):
    plan = formatted_plan(plans.confusion_matrix(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_connected_groups(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (5, 5), (3, 1), (20, 21), (21, 22), (22, 23)],
                                  "id1 long, id2 long")
    got = {r.doc_id: (r.group_id, r.group_size) for r in dd.connected_groups(edges).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 2), 11: (10, 2),
                   20: (20, 4), 21: (20, 4), 22: (20, 4), 23: (20, 4)}


def test_groups_of_near_duplicates_are_consistent(spark, odd):
    edges = plans.question_near_duplicates(spark, odd).select("id1", "id2").collect()
    groups = {r.doc_id: r.group_id for r in plans.question_duplicate_groups(spark, odd).collect()}
    for e in edges:
        assert groups[e.id1] == groups[e.id2]
    assert all(g <= d for d, g in groups.items())


def test_classifier_beats_baselines(spark, medium):
    preds = plans.duplicate_pair_classifier(spark, medium)
    pairs = spark.read.parquet(f"{medium}/question_pairs.parquet")
    test = pairs.filter(F.pmod("pair_id", F.lit(5)) == 0)
    train = pairs.filter(F.pmod("pair_id", F.lit(5)) != 0)
    assert preds.count() == test.count()
    majority = 1 if train.filter("is_duplicate = 1").count() * 2 > train.count() else 0
    joined = test.join(preds, "pair_id").join(plans.jaccard_labels(spark, medium), "pair_id")
    acc = joined.agg(F.avg((F.col("predicted") == F.col("is_duplicate")).cast("double")).alias("m"),
                     F.avg((F.lit(majority) == F.col("is_duplicate")).cast("double")).alias("b"),
                     F.avg((F.col("label") == F.col("is_duplicate")).cast("double")).alias("j")).collect()[0]
    assert acc.m >= acc.b and acc.m >= acc.j
    assert preds.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


SQL = [(n, getattr(sqls, n.upper() + "_SQL")) for n in (
    "pairs_to_documents", "text_normalize", "text_tokenize", "text_remove_stopwords", "text_profile",
    "vocabulary", "term_counts", "minhash_signatures", "lsh_bands", "lsh_buckets", "lsh_pair_predictions",
    "lsh_candidate_pairs", "jaccard_similarity", "jaccard_labels", "jaccard_char_similarity", "confusion_matrix",
    "classification_metrics", "lsh_eval_unlabelled", "question_duplicate_detection", "question_near_duplicates",
    "jaccard_threshold_sweep")]


@pytest.mark.parametrize("name,sql", SQL, ids=[n for n, _ in SQL])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert rows_of(getattr(plans, name)(spark, odd)) == sql_rows(odd, sql)


def test_band_sweep_row_equals_detection(spark, odd):
    sweep = {r.bands: r for r in plans.lsh_band_sweep(spark, odd).collect()}
    det = plans.question_duplicate_detection(spark, odd).collect()[0]
    assert (sweep[5].tp, sweep[5].fp, sweep[5].fn, sweep[5].tn) == (det.tp, det.fp, det.fn, det.tn)
    sweep_t = {round(r.threshold, 1): r for r in plans.jaccard_threshold_sweep(spark, odd).collect()}
    cm = plans.classification_metrics(spark, odd).collect()[0]
    assert (sweep_t[0.8].tp, sweep_t[0.8].fp) == (cm.tp, cm.fp)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 2), st.integers(0, 4)), min_size=1, max_size=120),
       st.sampled_from([1, 2, 5, 64]))
def test_candidate_pairs_property(spark, rows, chunk):
    rows = sorted({(d, b, f"k{k}") for d, b, k in rows})
    # one document has one key per band
    seen, unique = set(), []
    for d, b, k in rows:
        if (d, b) not in seen:
            seen.add((d, b))
            unique.append((d, b, k))
    bands = spark.createDataFrame(unique, "doc_id long, band_no int, band_key string")
    got = {(r.id1, r.id2): r.n_bands for r in dd.candidate_pairs(bands, chunk=chunk).collect()}
    assert got == brute_candidates(unique)


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: (min(ms), len(ms)) for ms in members.values() if len(ms) > 1 for v in ms}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_connected_groups_property(spark, edges):
    df = spark.createDataFrame(edges, "id1 long, id2 long")
    got = {r.doc_id: (r.group_id, r.group_size) for r in dd.connected_groups(df).collect()}
    assert got == union_find_groups(edges)


def test_texts_are_cut_into_terms_once(pairs):
    for df in (tx.term_sides(pairs).select(F.explode("terms")), tx.distinct_terms(pairs)):
        assert formatted_plan(df).count("INSET") == 1
