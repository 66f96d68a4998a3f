"""Small made-up tables, with the rows that real ones surprise with."""

from __future__ import annotations

import pytest

from made_texts import DOC_SCHEMA, prose


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; ids count from 0."""
    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, one very long word, a very long text, and signs of many scripts."""
    return [None, "", " \t\n", "one", "the same words again", "the same words again", "x" * 5000, prose(1, 20000),
            "Éa naïve CAFÉ — 東京 पाठ 😀 İi ΑΣ", "<|endoftext|>it'll end<|startoftext|>", "a\x1cb\x85c\xa0d\x0be"]
