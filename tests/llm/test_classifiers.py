"""Classifiers on texts that they have not learned from, and the field's probabilities against enumeration."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chain, language, quality, toxicity
from quarry.llm.samples import bounded_sample

from made_texts import DOC_SCHEMA, prose

SYLLABLES = {"aa": "an er the in or is", "bb": "ung keit sch der ver ein", "cc": "os que ado ci mente la"}


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    labels, steps = 3, 4
    scores, moves, first = (rng.random(shape) + 0.1 for shape in ((steps, 1, labels), (labels, labels), labels))
    pairs = np.zeros((labels, labels))
    likely = chain.forward_backward(scores, np.ones((steps, 1), bool), moves, first, pairs)
    expected, expected_pairs, total = np.zeros((steps, labels)), np.zeros((labels, labels)), 0.0
    for path in itertools.product(range(labels), repeat=steps):
        weight = first[path[0]] * np.prod([scores[i, 0, y] for i, y in enumerate(path)]) * np.prod([moves[p] for p in zip(path, path[1:])])
        total += weight
        for i, y in enumerate(path):
            expected[i, y] += weight
        for p in zip(path, path[1:]):
            expected_pairs[p] += weight
    assert np.allclose(likely[:, 0], expected / total) and np.allclose(pairs, expected_pairs / total)


@pytest.fixture(scope="module")
def languages(make_docs):
    names = [list(SYLLABLES)[i % 3] for i in range(120)]
    return make_docs([prose(i, 60, SYLLABLES[n]) for i, n in enumerate(names)], names)


def test_language_of_held_out_and_odd_texts(spark, make_docs, languages, odd_texts):
    model = language.fit_language_model(languages.filter("doc_id < 90"))
    rows = language.identify(languages.filter("doc_id >= 90"), model).collect()
    assert sum(r.lang_pred == list(SYLLABLES)[r.doc_id % 3] for r in rows) >= 29
    mixed = prose(500, 300, SYLLABLES["aa"]) + " " + prose(501, 100, SYLLABLES["bb"])
    odd = {r.doc_id: r for r in language.identify(make_docs([*odd_texts, "12 34 !!", mixed]), model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, len(odd_texts)))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert odd[len(odd_texts) + 1].lang_pred == "aa" and 0.15 < odd[len(odd_texts) + 1].shares["bb"] < 0.35
    signs = language.identify(make_docs(["½ ²", "① ②", "٣ x²"]), model).collect()
    assert [r.lang_pred == "und" for r in sorted(signs)] == [True, True, False]
    kept = language.keep_main_language(make_docs(["12", prose(7, 30), None]), model).collect()
    assert [r.doc_id for r in kept] == [1]
    empty = spark.createDataFrame([], DOC_SCHEMA)
    assert language.identify(empty, model).count() == 0
    assert language.identify(languages, language.fit_language_model(empty)).filter("lang_pred != 'und'").count() == 0


def test_toxic_passages(spark, make_docs):
    # made up for the test: "zorgle" and words that begin with "blix" stand for insults
    texts, labels = [], []
    for i in range(240):
        words, toxic = prose(i, 50).split(), i % 4 == 0
        if toxic:
            for at in (5, 17, 30, 44):
                words[at] = ["zorgle", "blixan", "blixer,", "blixorin"][(i // 4 + at) % 4]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs, marks = make_docs(texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(marks.filter("doc_id < 180"), docs)
    rows = toxicity.score_toxicity(docs.filter("doc_id >= 180"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows) >= 58
    insults = [texts[r.doc_id][s.start:s.end] for r in rows if r.doc_id % 4 == 0 for s in r.spans]
    assert insults and sum(w.startswith(("zorgle", "blix")) for w in insults) >= 0.95 * len(insults)


def test_toxicity_of_odd_texts(spark, make_docs, odd_texts):
    nothing = toxicity.fit_toxicity_model(spark.createDataFrame([], "doc_id long, toxic int"), make_docs(odd_texts))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(make_docs(odd_texts), nothing).collect()}
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[0].score == rows[1].score == 0


def test_pairwise_terms_equal_their_definition():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=(6, 4)))
    index, values = np.array([0, 2, 5, 1]), np.array([1.0, 0.5, 2.0, 1.0])
    raw, _ = machine.raw(index, values, np.array([0, 3]))
    pairs = sum(machine.factors[i, 1:] @ machine.factors[j, 1:] * x * y
                for (i, x), (j, y) in itertools.combinations(zip(index[:3], values[:3]), 2))
    assert np.allclose(raw, [0.3 + machine.factors[index[:3], 0] @ values[:3] + pairs, 0.3 + machine.factors[1, 0]])


def test_quality_of_held_out_and_odd_texts(spark, make_docs, odd_texts):
    texts = [prose(i, 80) if i % 3 else " | ".join(prose(i, 80).upper().split()) for i in range(240)]
    docs = make_docs(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    machine = quality.fit_quality_model(labels.filter("doc_id < 180"), docs)
    rows = quality.score_quality(docs.filter("doc_id >= 180"), machine).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows) >= 58
    odd = quality.score_quality(make_docs(odd_texts), machine).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score <= 1 for r in odd)
    assert quality.keep_good(docs, machine).columns == docs.columns
    untrained = quality.fit_quality_model(labels.limit(0), docs)
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_repeated_ids_do_not_enlarge_a_sample(spark):
    rows = spark.createDataFrame([(i % 3, f"t{i}") for i in range(90)], "doc_id long, text string")
    assert len(bounded_sample(rows.select("doc_id").distinct(), rows, 20)) == 20
