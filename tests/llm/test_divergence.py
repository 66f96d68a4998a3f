"""Source audits against a sum over every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from made_texts import DOC_SCHEMA, prose
from quarry.llm import divergence, jobs


def brute_force(rows: list, least: int = 10) -> set:
    lower = str.maketrans(divergence.UPPER, divergence.LOWER)
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(lower))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs.keys() | {g[0] for g in counts}:
        kept = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)
        groups = {s: c for (a, s), c in counts.items() if a == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-gap(p[s][t], whole[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -value, n) for n, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    syllables = {"en": "an er the IN or", "fr": "é le la ou ça", "": "東 京 pa"}
    rows = [(i, prose(i, 4 + i % 40, syllables[lang] if i % 4 else "an le pa QU"), lang or None, "hot" if i % 3 else f"s{i % 8}", 0)
            for i, lang in enumerate(["en", "fr", ""] * 130)]
    rows += [(900, None, "en", "silent", 0), (901, "", "de", "alone", 0), (902, "12 - 34", "de", None, 0), (903, "x" * 9000, None, "", 0), (904, "rare", "de", "third", 0)]
    return spark.createDataFrame(rows + rows[:5], DOC_SCHEMA).repartition(5).withColumn("term", F.lit(0)).withColumn("n", F.lit(0))


@pytest.mark.parametrize("part", [divergence.PART, 40])
def test_equals_sum_over_all_terms(docs, part):
    rows = divergence.audit(docs, part=part).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == brute_force(docs.collect())


def test_shares_of_huge_counts(spark):
    row = spark.createDataFrame([(5 * 10**15, 10**16, 3)], "n long, total long, terms long").select(divergence.share("n")).first()
    assert row[0] == 1 + 10**9 * (5 * 10**15 + 2) // (10**16 + 6)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_job_equals_brute_force(spark, small):
    assert {tuple(r) for r in jobs.source_divergence(spark, small).collect()} == brute_force(jobs.read_documents(spark, small).collect())
