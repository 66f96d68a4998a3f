"""The duplicate-question results stated in portable SQL (DuckDB dialect) over a ``question_pairs`` view.

These statements are independent restatements used to test the Spark jobs of ``dedup``; the
MinHash hash constants are generated from the same seed rule as ``functions.hashing``.
"""

from __future__ import annotations

from ..functions.hashing import PRIME, coefficients
from ..functions.text import ENGLISH_STOP_WORDS

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_WS = r"[ \t\n\x0B\f\r]"

_SIDES = """
sides AS (
  SELECT pair_id, 1 AS side, id1 AS doc_id, text1 AS text FROM question_pairs
  UNION ALL
  SELECT pair_id, 2 AS side, id2 AS doc_id, text2 AS text FROM question_pairs
)"""

_NORM = rf"lower(regexp_replace({{t}}, '[^A-Za-z \t\n\x0B\f\r]', '', 'g'))"


def _tokens(expr: str) -> str:
    norm = _NORM.format(t=expr)
    return f"coalesce(list_filter(regexp_split_to_array({norm}, '{_WS}+'), lambda x: x <> ''), [])"


def _terms(expr: str) -> str:
    return f"list_filter({_tokens(expr)}, lambda x: NOT list_contains({_STOP}, lower(x)))"


def _jaccard(a: str, b: str) -> str:
    return (f"CASE WHEN len(list_distinct(list_concat({a}, {b}))) = 0 THEN NULL ELSE "
            f"CAST(len(list_intersect(list_distinct({a}), list_distinct({b}))) AS DOUBLE) / "
            f"len(list_distinct(list_concat({a}, {b}))) END")


PAIRS_TO_DOCUMENTS_SQL = f"WITH {_SIDES} SELECT pair_id, side, doc_id, text FROM sides"

TEXT_NORMALIZE_SQL = f"WITH {_SIDES} SELECT pair_id, side, {_NORM.format(t='text')} AS normalized FROM sides"

TEXT_TOKENIZE_SQL = f"WITH {_SIDES} SELECT pair_id, side, {_tokens('text')} AS tokens FROM sides"

TEXT_REMOVE_STOPWORDS_SQL = f"WITH {_SIDES} SELECT pair_id, side, {_terms('text')} AS terms FROM sides"

TEXT_PROFILE_SQL = f"""WITH {_SIDES}
SELECT pair_id, side, CAST(length(text) AS INTEGER) AS n_chars,
       CAST(length(replace(text, ' ', '')) AS INTEGER) AS n_nonspace, trim(lower(text), ' ') AS cleaned
FROM sides"""

_VOCAB = f"""{_SIDES},
side_terms AS (SELECT pair_id, side, unnest({_terms('text')}) AS term FROM sides),
per_side AS (SELECT pair_id, side, term, count(*) AS c FROM side_terms GROUP BY ALL),
per_term AS (SELECT term, CAST(sum(c) AS BIGINT) AS tf, count(*) AS df FROM per_side GROUP BY term HAVING count(*) >= 2),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, tf, df
          FROM per_term QUALIFY row_number() OVER (ORDER BY tf DESC, term) <= 262144),
docs AS (SELECT doc_id, max(text) AS text FROM sides GROUP BY doc_id),
doc_terms AS (SELECT doc_id, unnest({_terms('text')}) AS term FROM docs),
term_counts AS (SELECT d.doc_id, d.term, v.term_index, count(*) AS tf
                FROM doc_terms d JOIN vocab v ON d.term = v.term GROUP BY ALL)"""

VOCABULARY_SQL = f"WITH {_VOCAB} SELECT term, term_index, tf, df FROM vocab"

TERM_COUNTS_SQL = f"WITH {_VOCAB} SELECT doc_id, term, term_index, tf FROM term_counts"

_M = "CAST(('0x' || substr(md5({t}), 1, 8)) AS BIGINT)"
_HASHES = ",\n       ".join(
    f"min(({a} * (x % {PRIME}) + {b}) % {PRIME}) AS h{i}" for i, (a, b) in enumerate(coefficients(30, 42)))
_SIG = f"""{_VOCAB},
hashed AS (SELECT doc_id, {_M.format(t='term')} AS x FROM term_counts),
mins AS (SELECT doc_id,
       {_HASHES}
       FROM hashed GROUP BY doc_id),
sigs AS (SELECT doc_id, [{", ".join(f"h{i}" for i in range(30))}] AS signature FROM mins),
bands AS (SELECT doc_id, CAST(b AS INTEGER) AS band_no,
                 array_to_string(signature[b * 6 + 1: b * 6 + 6], ',') AS band_key
          FROM sigs, range(5) r(b)),
predictions AS (
  SELECT p.pair_id, CAST(coalesce(bool_or(b1.band_key IS NOT NULL AND b1.band_key = b2.band_key), false) AS INTEGER) AS predicted
  FROM question_pairs p
  LEFT JOIN bands b1 ON b1.doc_id = p.id1
  LEFT JOIN bands b2 ON b2.doc_id = p.id2 AND b2.band_no = b1.band_no
  GROUP BY p.pair_id),
candidates AS (
  SELECT a.doc_id AS id1, b.doc_id AS id2, CAST(count(*) AS INTEGER) AS n_bands
  FROM bands a JOIN bands b ON a.band_no = b.band_no AND a.band_key = b.band_key AND a.doc_id < b.doc_id
  GROUP BY ALL),
jac AS (SELECT pair_id, {_jaccard(_tokens('text1'), _tokens('text2'))} AS jaccard FROM question_pairs),
labels AS (SELECT pair_id, CAST(coalesce(jaccard > 0.8, false) AS INTEGER) AS label FROM jac)"""

MINHASH_SIGNATURES_SQL = f"WITH {_SIG} SELECT doc_id, signature FROM sigs"

LSH_BANDS_SQL = f"WITH {_SIG} SELECT doc_id, band_no, band_key FROM bands"

LSH_BUCKETS_SQL = f"""WITH {_SIG}
SELECT band_no, band_key, count(*) AS size, list_sort(list(doc_id)) AS members FROM bands GROUP BY ALL"""

LSH_PAIR_PREDICTIONS_SQL = f"WITH {_SIG} SELECT pair_id, predicted FROM predictions"

LSH_CANDIDATE_PAIRS_SQL = f"WITH {_SIG} SELECT id1, id2, n_bands FROM candidates"

JACCARD_SIMILARITY_SQL = f"WITH {_SIG} SELECT pair_id, jaccard FROM jac"

JACCARD_LABELS_SQL = f"WITH {_SIG} SELECT pair_id, label FROM labels"

_CHARS = "coalesce(regexp_extract_all({t}, '(?s)(.)', 1), [])"
JACCARD_CHAR_SIMILARITY_SQL = f"""
WITH j AS (SELECT pair_id, {_jaccard(_CHARS.format(t='text1'), _CHARS.format(t='text2'))} AS jaccard FROM question_pairs)
SELECT pair_id, jaccard, CAST(coalesce(jaccard > 0.8, false) AS INTEGER) AS label FROM j"""

_METRICS = """SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy
FROM cells"""


def _cells(source: str, actual: str, predicted: str) -> str:
    return f"""cells AS (SELECT
  count(*) FILTER (WHERE {predicted} = 1 AND {actual} = 1) AS tp,
  count(*) FILTER (WHERE {predicted} = 1 AND {actual} = 0) AS fp,
  count(*) FILTER (WHERE {predicted} = 0 AND {actual} = 1) AS fn,
  count(*) FILTER (WHERE {predicted} = 0 AND {actual} = 0) AS tn
  FROM {source})"""


CONFUSION_MATRIX_SQL = f"""WITH {_SIG},
scored AS (SELECT p.is_duplicate AS actual, r.predicted FROM question_pairs p JOIN predictions r USING (pair_id)),
{_cells('scored', 'actual', 'predicted')}
SELECT * FROM (VALUES (1, 1), (1, 0), (0, 1), (0, 0)) v(predicted, actual),
  LATERAL (SELECT CASE WHEN v.predicted = 1 AND v.actual = 1 THEN tp WHEN v.predicted = 1 THEN fp
                       WHEN v.actual = 1 THEN fn ELSE tn END AS n FROM cells)"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_SIG},
scored AS (SELECT p.is_duplicate AS actual, l.label AS predicted FROM question_pairs p JOIN labels l USING (pair_id)),
{_cells('scored', 'actual', 'predicted')}
{_METRICS}"""

LSH_EVAL_UNLABELLED_SQL = f"""WITH {_SIG},
scored AS (SELECT l.label AS actual, r.predicted FROM predictions r JOIN labels l USING (pair_id)),
{_cells('scored', 'actual', 'predicted')}
{_METRICS}"""

QUESTION_DUPLICATE_DETECTION_SQL = f"""WITH {_SIG},
scored AS (SELECT p.is_duplicate AS actual, r.predicted FROM question_pairs p JOIN predictions r USING (pair_id)),
{_cells('scored', 'actual', 'predicted')}
{_METRICS}"""

QUESTION_NEAR_DUPLICATES_SQL = f"""WITH {_SIG},
tok AS (SELECT doc_id, {_tokens('text')} AS tokens FROM docs),
scored AS (SELECT c.id1, c.id2, c.n_bands, {_jaccard('coalesce(t1.tokens, [])', 'coalesce(t2.tokens, [])')} AS jaccard
           FROM candidates c LEFT JOIN tok t1 ON t1.doc_id = c.id1 LEFT JOIN tok t2 ON t2.doc_id = c.id2)
SELECT id1, id2, n_bands, jaccard FROM scored WHERE jaccard > 0.8"""

JACCARD_THRESHOLD_SWEEP_SQL = f"""WITH {_SIG},
t AS (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(10) r(i)),
s AS (SELECT t.threshold, p.is_duplicate AS actual, CAST(coalesce(j.jaccard > t.threshold, false) AS INTEGER) AS predicted
      FROM question_pairs p JOIN jac j USING (pair_id), t),
g AS (SELECT threshold,
  count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND actual = 0) AS fp,
  count(*) FILTER (WHERE predicted = 0 AND actual = 1) AS fn, count(*) FILTER (WHERE predicted = 0 AND actual = 0) AS tn
  FROM s GROUP BY threshold),
c AS (SELECT t.threshold, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn
      FROM t LEFT JOIN g USING (threshold))
SELECT threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy
FROM c"""
