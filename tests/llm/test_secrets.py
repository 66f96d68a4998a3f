"""Secrets against the same patterns in Python, and strings of no known form. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import time

from quarry.llm import secrets

from made_texts import DOC_SCHEMA, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_forms_and_masks(make_docs, odd_texts):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [*odd_texts, "secret: token: abcdefgh1", "token=token=abcdefgh", f"password='{digits(40)}' and Api_Key = short", "é😀 PASSWD:abcdefgh",
             f"AKIA{'A1B2' * 4} AKIAAKIAAKIA1234 AKIA123 {digits(31)} {digits(32)}{digits(5)}g"]
    texts += [f"{prose(i, 30)} token = \"{digits(40)} {prose(i + 90, 30)}" for i in range(40)]
    docs = make_docs(texts)
    ratios = secrets.fit_random_strings(docs)
    rows = secrets.find_secrets(docs, ratios).collect()
    for row in rows:
        found = sorted((s.start, s.kind, s.end) for k in secrets.KINDS[:3] for s in row[k])
        assert found == known(texts[row.doc_id]), texts[row.doc_id][:200]
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs.selectExpr("*", "1 AS hex", "2 AS row"), ratios).collect()}
    assert masked[0].text is None and masked[3].text == "one" and masked[3].hex == 1 and masked[3].row == 2
    assert all(not known(r.text) for r in masked.values())
    changed = masked[len(odd_texts) + 2]
    assert changed.text == "[secret]' and Api_Key = short" and changed.n_chars == len(changed.text)


def test_random_strings_and_ordinary_names(make_docs):
    rng = random.Random(3)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"{prose(i, 200)} password={key(30)}" for i in range(60)]
    ratios = secrets.fit_random_strings(make_docs(texts))
    new = make_docs([f"found {key(24)} here", "antherinorisatonto and the_inner_reason_is", "4087441028983991"])
    rows = sorted(secrets.find_secrets(new, ratios).collect())
    assert [(s.start, s.end) for s in rows[0].random] == [(6, 30)] and not rows[1].random and not rows[2].random


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    assert secrets.find_secrets(docs, secrets.fit_random_strings(docs)).count() == 0


def test_very_long_strings_and_many_secrets(make_docs):
    rng = random.Random(6)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    many = " ".join(f"token=abcdefgh{i}" for i in range(10_000))
    docs = make_docs([image, many, f"secret={image}"])
    started = time.monotonic()
    masked = [r.text for r in sorted(secrets.mask_secrets(docs, secrets.fit_random_strings(docs)).collect())]
    assert masked == [secrets.MASK, " ".join([secrets.MASK] * 10_000), secrets.MASK]
    assert time.monotonic() - started < 60
