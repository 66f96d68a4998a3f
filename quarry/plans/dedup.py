"""Duplicate-question jobs over the ``question_pairs`` table of a data folder.

The detection chain is: stack both sides -> normalise, tokenise, drop stop words -> fit the
vocabulary -> per-question term counts -> 30 MinHash values -> 5 bands of 6 -> predict a pair
when its two questions share a band -> score against the human labels. Every step is a
DataFrame transformation; the vocabulary (bounded by ``max_terms``) is the only broadcast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tf
from ..operators import dedup as dd
from ..operators import evaluation as ev
from ..operators import text as tx
from ..session import cut_lineage, large, scratch_dir
from ..sources.tables import read_pairs

SWEEP_LAYOUTS = ((1, 30), (2, 15), (3, 10), (5, 6), (6, 5), (10, 3), (15, 2), (30, 1))
SWEEP_THRESHOLDS = tuple(i / 10 for i in range(10))


# ---------------------------------------------------------------- text preparation
def text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair side reduced to lower-case ASCII letters and whitespace."""
    return tx.normalized_sides(read_pairs(spark, base_dir))


def text_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair side split into word tokens."""
    return tx.tokenized_sides(read_pairs(spark, base_dir))


def text_remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair side's tokens without English stop words."""
    return tx.term_sides(read_pairs(spark, base_dir)).select("pair_id", "side", "terms")


def pairs_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of every pair as one row each."""
    return tx.pairs_to_documents(read_pairs(spark, base_dir))


def text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, non-space length and trimmed lower-case text of each pair side."""
    return tx.text_profile(read_pairs(spark, base_dir))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms in at least two pair sides, indexed by falling total count."""
    return tx.vocabulary(read_pairs(spark, base_dir))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary term counts per distinct question."""
    pairs = read_pairs(spark, base_dir)
    return tx.term_counts(pairs, tx.vocabulary(pairs))


# ---------------------------------------------------------------- signatures and bands
def signatures_of(pairs: DataFrame) -> DataFrame:
    """MinHash signatures of every question of ``pairs`` (materialised: several steps reuse them)."""
    vocab = tx.vocabulary(pairs)
    # distinct terms per question are enough for minima: no per-term count is needed
    return cut_lineage(dd.minhash_signatures(tx.distinct_terms(pairs), vocab))


def minhash_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-value MinHash signature per question."""
    return signatures_of(read_pairs(spark, base_dir))


def lsh_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five bands of six signature values per question, keyed by their values."""
    return dd.lsh_bands(signatures_of(read_pairs(spark, base_dir)))


def lsh_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions sharing each (band, key), singletons included."""
    return dd.lsh_buckets(dd.lsh_bands(signatures_of(read_pairs(spark, base_dir))))


def lsh_pair_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for a labelled pair whose questions share a band, else 0."""
    pairs = read_pairs(spark, base_dir)
    return dd.pair_predictions(pairs, signatures_of(pairs))


def lsh_candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of distinct questions colliding in at least one band."""
    return dd.candidate_pairs(dd.lsh_bands(signatures_of(read_pairs(spark, base_dir))))


# ---------------------------------------------------------------- similarity and scoring
def jaccard_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token-set Jaccard of each labelled pair."""
    return dd.pair_jaccard(read_pairs(spark, base_dir))


def jaccard_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate label from token Jaccard strictly above 0.8."""
    return dd.jaccard_labels(read_pairs(spark, base_dir))


def jaccard_char_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard of the sets of characters of the raw texts, with its 0.8 label."""
    return dd.pair_char_jaccard(read_pairs(spark, base_dir))


def _lsh_scored(pairs: DataFrame) -> DataFrame:
    return pairs.select("pair_id", F.col("is_duplicate").alias("actual")).join(
        dd.pair_predictions(pairs, signatures_of(pairs)), "pair_id")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """LSH predictions against human labels, four cells."""
    return ev.confusion_matrix(_lsh_scored(read_pairs(spark, base_dir)))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard-above-0.8 labels scored against human labels."""
    pairs = read_pairs(spark, base_dir)
    scored = pairs.select("pair_id", F.col("is_duplicate").alias("actual")).join(
        dd.jaccard_labels(pairs).withColumnRenamed("label", "predicted"), "pair_id")
    return ev.classification_metrics(scored)


def lsh_eval_unlabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """LSH predictions scored against Jaccard-above-0.8 labels; human labels unused."""
    pairs = read_pairs(spark, base_dir)
    scored = dd.pair_predictions(pairs, signatures_of(pairs)).join(
        dd.jaccard_labels(pairs).withColumnRenamed("label", "actual"), "pair_id")
    return ev.classification_metrics(scored)


def question_duplicate_detection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole detection job: writes predictions, the confusion matrix and the metrics row.

    Outputs go to ``out_dir`` (a new folder under the shared checkpoint folder when not given):
    ``predictions/``, ``confusion/`` and ``metrics/``. Returns the metrics row read back.
    """
    out = (out_dir or scratch_dir(spark, "detection")).rstrip("/")
    pairs = read_pairs(spark, base_dir)
    scored = cut_lineage(_lsh_scored(pairs))
    scored.select("pair_id", "predicted").write.mode("overwrite").parquet(f"{out}/predictions")
    ev.confusion_matrix(scored).coalesce(1).write.mode("overwrite").parquet(f"{out}/confusion")
    ev.classification_metrics(scored).coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def question_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus pairs that collide in a band and have token Jaccard above 0.8."""
    pairs = read_pairs(spark, base_dir)
    candidates = dd.candidate_pairs(dd.lsh_bands(signatures_of(pairs)))
    return dd.near_duplicates(candidates, tx.documents(pairs))


def question_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of questions linked transitively by verified near-duplicate pairs.

    Questions with the same words are near-duplicates of each other. Only the one with the smallest id is compared with
    other questions; the rest are linked to it, so a question repeated many times costs one link each.
    """
    pairs = read_pairs(spark, base_dir)
    docs, signatures = tx.documents(pairs), signatures_of(pairs)
    words = docs.select("doc_id", F.sort_array(F.array_distinct(tf.tokenize(tf.normalize(F.col("text"))))).alias("words"))
    signed = cut_lineage(words.join(large(signatures.select("doc_id")), "doc_id", "left_semi"))
    firsts = signed.groupBy("words").agg(F.min("doc_id").alias("id1"))
    repeats = signed.join(large(firsts), "words").filter("doc_id != id1").select("id1", F.col("doc_id").alias("id2"))
    compared = signatures.join(large(firsts.select(F.col("id1").alias("doc_id"))), "doc_id", "left_semi")
    near = dd.near_duplicates(dd.candidate_pairs(dd.lsh_bands(compared)), docs).select("id1", "id2")
    return dd.connected_groups(near.unionByName(repeats))


def duplicate_group_sizes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many near-duplicate groups there are of each size, and the first group of that size.

    Writes every group with its size, largest first, to ``<out_dir>/groups``.
    """
    out = (out_dir or scratch_dir(spark, "group-sizes")).rstrip("/")
    groups = question_duplicate_groups(spark, base_dir).groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    groups.orderBy(F.desc("group_size"), "group_id").write.parquet(f"{out}/groups")
    return spark.read.parquet(f"{out}/groups").groupBy("group_size").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("group_size").alias("n_questions"), F.min("group_id").alias("first_group_id"))


def question_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs labelled "not a duplicate" whose questions other labels connect, directly or through further questions."""
    return dd.label_conflicts(read_pairs(spark, base_dir))


def lsh_collision_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each tenth of the Jaccard scale, the share of pairs that the banding predicts and the share theory expects."""
    pairs = read_pairs(spark, base_dir)
    vocab = tx.vocabulary(pairs)
    terms = cut_lineage(tx.distinct_terms(pairs).join(F.broadcast(vocab.select("term", "term_index")), "term"))
    sets = terms.groupBy("doc_id").agg(F.collect_list("term_index").alias("terms"))
    signatures = cut_lineage(dd.minhash_signatures(terms.select("doc_id", "term"), vocab))
    return ev.collision_curve(dd.pair_term_overlap(pairs, sets).join(dd.pair_predictions(pairs, signatures), "pair_id"))


def lsh_band_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and accuracy of eight band layouts of the same 30 hash values."""
    pairs = read_pairs(spark, base_dir)
    masked = dd.pair_masks(pairs, signatures_of(pairs))
    aggs = []
    for b, r in SWEEP_LAYOUTS:
        pred, act = dd.band_hit(F.col("mask"), b, r), F.col("is_duplicate")
        aggs += [F.count_if((pred == 1) & (act == 1)).alias(f"tp_{b}"), F.count_if((pred == 1) & (act == 0)).alias(f"fp_{b}"),
                 F.count_if((pred == 0) & (act == 1)).alias(f"fn_{b}"), F.count_if((pred == 0) & (act == 0)).alias(f"tn_{b}")]
    counts = masked.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(b).alias("bands"), F.lit(r).alias("rows_per_band"),
                              *[F.col(f"{c}_{b}").alias(c) for c in ("tp", "fp", "fn", "tn")])
                     for b, r in SWEEP_LAYOUTS])
    return ev._ratios(counts.select(F.inline(rows)))


def jaccard_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard-threshold labels at 0.0, 0.1, ..., 0.9 scored against human labels."""
    pairs = read_pairs(spark, base_dir)
    scored = pairs.select("pair_id", "is_duplicate").join(dd.pair_jaccard(pairs), "pair_id")
    aggs = []
    for i, t in enumerate(SWEEP_THRESHOLDS):
        pred = F.coalesce(F.col("jaccard") > F.lit(t), F.lit(False))
        act = F.col("is_duplicate")
        aggs += [F.count_if(pred & (act == 1)).alias(f"tp_{i}"), F.count_if(pred & (act == 0)).alias(f"fp_{i}"),
                 F.count_if(~pred & (act == 1)).alias(f"fn_{i}"), F.count_if(~pred & (act == 0)).alias(f"tn_{i}")]
    counts = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).cast("double").alias("threshold"),
                              *[F.col(f"{c}_{i}").alias(c) for c in ("tp", "fp", "fn", "tn")])
                     for i, t in enumerate(SWEEP_THRESHOLDS)])
    return ev._ratios(counts.select(F.inline(rows)))


# ---------------------------------------------------------------- learned classifier
FEATURES = ("tok_jaccard", "term_jaccard", "char_jaccard", "sig_agree", "both_signed", "len_ratio",
            "len_diff", "word_diff", "same_id", "freq_min", "freq_max", "first_word_eq", "lsh_hit")


def pair_features(pairs: DataFrame) -> DataFrame:
    """Numeric features of each pair: text overlaps, signature agreement, lengths and id popularity."""
    sigs = signatures_of(pairs)
    masked = dd.pair_masks(pairs, sigs)
    popularity = tx.pairs_to_documents(pairs).groupBy("doc_id").agg(F.count(F.lit(1)).alias("uses"))
    p1 = popularity.select(F.col("doc_id").alias("id1"), F.col("uses").alias("_u1"))
    p2 = popularity.select(F.col("doc_id").alias("id2"), F.col("uses").alias("_u2"))
    t1, t2 = tf.tokenize(tf.normalize(F.col("text1"))), tf.tokenize(tf.normalize(F.col("text2")))
    l1, l2 = F.coalesce(F.length("text1"), F.lit(0)), F.coalesce(F.length("text2"), F.lit(0))
    feats = masked.join(p1, "id1", "left").join(p2, "id2", "left").select(
        "pair_id", "is_duplicate",
        F.coalesce(tf.token_set_jaccard(t1, t2), F.lit(0.0)).alias("tok_jaccard"),
        F.coalesce(tf.token_set_jaccard(tf.remove_stopwords(t1), tf.remove_stopwords(t2)), F.lit(0.0)).alias("term_jaccard"),
        F.coalesce(tf.token_set_jaccard(tf.code_points(F.col("text1")), tf.code_points(F.col("text2"))),
                   F.lit(0.0)).alias("char_jaccard"),
        (F.coalesce(F.bit_count("mask"), F.lit(0)) / F.lit(30.0)).alias("sig_agree"),
        F.col("mask").isNotNull().cast("double").alias("both_signed"),
        F.when(F.greatest(l1, l2) > 0, F.least(l1, l2) / F.greatest(l1, l2)).otherwise(F.lit(1.0)).alias("len_ratio"),
        F.log1p(F.abs(l1 - l2)).alias("len_diff"),
        F.log1p(F.abs(F.size(t1) - F.size(t2))).alias("word_diff"),
        (F.col("id1") == F.col("id2")).cast("double").alias("same_id"),
        F.log1p(F.least(F.coalesce("_u1", F.lit(0)), F.coalesce("_u2", F.lit(0)))).alias("freq_min"),
        F.log1p(F.greatest(F.coalesce("_u1", F.lit(0)), F.coalesce("_u2", F.lit(0)))).alias("freq_max"),
        F.coalesce(F.get(t1, 0) == F.get(t2, 0), F.lit(False)).cast("double").alias("first_word_eq"),
        dd.band_hit(F.col("mask"), dd.BANDS, dd.ROWS).cast("double").alias("lsh_hit"),
    )
    return feats


def duplicate_pair_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression on pair features, fitted on pairs with ``pair_id mod 5 != 0``.

    Returns ``(pair_id, probability, predicted)`` for the held-out pairs (``pair_id mod 5 = 0``),
    whose labels are never used for fitting.
    """
    pairs = read_pairs(spark, base_dir)
    feats = cut_lineage(VectorAssembler(inputCols=list(FEATURES), outputCol="features")
                        .transform(pair_features(pairs)))
    train = feats.filter(F.pmod(F.col("pair_id"), F.lit(5)) != 0).withColumn("label", F.col("is_duplicate").cast("double"))
    test = feats.filter(F.pmod(F.col("pair_id"), F.lit(5)) == 0)
    if train.limit(1).count() == 0:
        # nothing to learn from: every held-out pair gets the not-duplicate prediction
        return test.select("pair_id", F.lit(0.0).alias("probability"), F.lit(0).alias("predicted"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4).fit(train)
    scored = model.transform(test)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("pair_id", prob.alias("probability"),
                         (prob >= F.lit(0.5)).cast("int").alias("predicted"))
