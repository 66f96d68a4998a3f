"""Invented prose for the tests."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, syllables: str = "an er the in or is at on to re") -> str:
    """Invented words from a few syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))
