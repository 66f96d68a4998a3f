"""Column expressions for cleaning and tokenising question text, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def normalize(text: Column) -> Column:
    """Keep only ASCII letters and the six whitespace characters, then lower-case.

    Digits, punctuation and non-ASCII letters vanish (``e-mail`` -> ``email``); whitespace is kept
    as it was. Null stays null.
    """
    # joining what is kept takes a third of the time of replacing the rest
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(f"([A-Za-z{WHITESPACE_CLASS}]+)"), 1), ""))


def tokenize(text: Column) -> Column:
    """Maximal runs of non-whitespace, in order, repeats kept; never an empty token.

    Null text gives an empty array.
    """
    parts = F.split(text, f"[{WHITESPACE_CLASS}]+")
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def remove_stopwords(tokens: Column, words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words (compared case-insensitively), keeping order and repeats of the rest.

    ``isin`` over a literal list is planned as a hash-set lookup, so each token costs one probe
    rather than a scan of the list.
    """
    lowered = tuple(w.lower() for w in words)
    return F.filter(tokens, lambda t: ~F.lower(t).isin(*lowered))


def terms(text: Column) -> Column:
    """The duplicate detector's terms: normalised, tokenised, stop words removed."""
    return remove_stopwords(tokenize(normalize(text)))


def token_set_jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two token arrays taken as sets; null when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter.cast("double") / union.cast("double"))


def code_points(text: Column) -> Column:
    """The text's Unicode code points as one-character strings; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("(?s)(.)"), 1), F.array().cast("array<string>"))
