"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import near_duplicates as nd

from made_texts import DOC_SCHEMA, prose


def shingles(text, words):
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def groups_by_brute_force(texts, words):
    sets = [shingles(t, words) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def edited(text, share, rng):
    return " ".join(w if rng.random() > share else f"new{rng.randint(0, 9999)}" for w in text.split())


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_brute_force(make_docs, odd_texts, words):
    rng = random.Random(words)
    texts = list(odd_texts)
    for seed in range(12):
        base = prose(seed, rng.randint(3, 200))
        texts += [base, base.upper(), base + " end"] + [edited(base, rng.choice([0.01, 0.03, 0.08, 0.2]), rng) for _ in range(12)]
    texts += [edited(prose(99, 150), 0.05, rng) for _ in range(150)]  # near copies of a text that is not there itself
    rows = nd.near_duplicates(make_docs(texts), words, 0.8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == groups_by_brute_force(texts, words)


def test_empty_table_and_clashing_columns(spark, make_docs):
    assert nd.near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    docs = make_docs(["a b c d e f", "a b c d e f"]).selectExpr("*", "1 AS doc", "2 AS signature", "3 AS kept")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def test_null_and_repeated_ids(spark):
    one, near, other = prose(1, 100), prose(1, 100) + " end", prose(2, 100)
    rows = [(None, one), (None, one), (7, one), (7, one), (5, near), (None, near), (None, other), (None, other), (5, prose(3, 100)), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda r: (str(r[0]), str(r[1]))
    kept = [tuple(r) for r in nd.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=key) == sorted([(5, near), (None, other), (5, prose(3, 100)), (None, None), (None, "")], key=key)
    found = nd.near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 5
    assert sum(r.component_id == 5 for r in found) == 7 and sum(r.component_id is None for r in found) == 4


def test_counts_of_common_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(20)]
    assert nd.common_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_no_table_that_grows_is_sent_to_all_executors(make_docs):
    texts = [prose(seed // 2, 60) for seed in range(20)]
    found = nd.near_duplicates(make_docs(texts), 2, 0.8)
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
