"""MinHash signatures, banded locality-sensitive hashing and near-duplicate pairs.

Design notes for large corpora:

* The vocabulary has a fixed maximum size and is broadcast with one number per term. All hash values follow
  from that number and are reduced per document with 30 ``min`` aggregates: one shuffle, map-side combine.
* Labelled pairs are predicted by joining each side to its signature and comparing band slices;
  that is linear in the number of pairs and never builds buckets.
* Corpus-wide candidate pairs come from an equi-join on ``(band_no, band_key)``. A bucket with
  ``m`` members yields ``m(m-1)/2`` pairs, so big buckets are split into chunks of at most
  ``chunk`` members and every chunk pair becomes its own join key: the quadratic output of a hot
  bucket is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hashing
from ..functions import text as tf
from ..session import cut_lineage, large

NUM_HASHES = 30
BANDS = 5
ROWS = 6
SEED = 42
THRESHOLD = 0.8


def minhash_signatures(terms: DataFrame, vocab: DataFrame, num_hashes: int = NUM_HASHES,
                       seed: int = SEED) -> DataFrame:
    """``(doc_id, signature array<bigint>)`` from per-document vocabulary terms ``(doc_id, term)``.

    Documents with no vocabulary term get no row.
    """
    keyed = F.broadcast(vocab.select("term", hashing.term_key(F.col("term")).alias("_x")))
    mins = [F.min(h).alias(f"_m{i}") for i, h in enumerate(hashing.key_hashes(F.col("_x"), num_hashes, seed))]
    return (terms.select("doc_id", "term").join(keyed, "term")
            .groupBy("doc_id").agg(*mins)
            .select("doc_id", F.array(*[F.col(f"_m{i}") for i in range(num_hashes)]).alias("signature")))


def band_slice(signature: Column, band: Column | int, rows: int) -> Column:
    """Values ``band*rows+1 .. band*rows+rows`` (1-based) of a signature."""
    start = (F.lit(band) if isinstance(band, int) else band) * F.lit(rows) + F.lit(1)
    return F.slice(signature, start, F.lit(rows))


def lsh_bands(signatures: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, band_no, band_key)``: each band's values in decimal joined by ``','``."""
    keys = F.array(*[
        F.array_join(F.transform(band_slice(F.col("signature"), b, rows), lambda v: v.cast("string")), ",")
        for b in range(bands)])
    checked = F.when(F.size("signature") == F.lit(bands * rows), keys).otherwise(
        F.raise_error(F.lit(f"signature length must equal bands * rows = {bands * rows}")))
    return (signatures.select("doc_id", F.posexplode(checked).alias("band_no", "band_key"))
            .select("doc_id", F.col("band_no").cast("int"), "band_key"))


def lsh_buckets(bands: DataFrame) -> DataFrame:
    """One row per ``(band_no, band_key)`` with its size and ascending members, singletons included."""
    return (bands.groupBy("band_no", "band_key")
            .agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("doc_id")).alias("members")))


def candidate_pairs(bands: DataFrame, chunk: int = 256) -> DataFrame:
    """Every pair ``id1 < id2`` sharing a band key in at least one band, with ``n_bands``.

    A pair that shares several bands meets in each, but stays only in the first of them: every document carries the
    buckets of all its bands, so a pair's bands are counted on the spot and no pair is shuffled. A bucket goes by its smallest member.

    No bucket is skipped. Members of a bucket larger than ``chunk`` are spread over
    ``k = ceil(size / chunk)`` chunks by a hash of the id, and the join key becomes
    ``(band_no, bucket, chunk_a, chunk_b)`` with ``chunk_a <= chunk_b``, so a hot bucket is
    joined by ``k(k+1)/2`` tasks of bounded size.
    """
    sizes = (bands.groupBy("band_no", "band_key").agg(F.count(F.lit(1)).alias("_size"), F.min("doc_id").alias("_bucket"))
             .filter(F.col("_size") > 1))
    member = F.struct("band_no", "_bucket", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk))).cast("int").alias("_k"))
    docs = bands.join(large(sizes), ["band_no", "band_key"]).groupBy("doc_id").agg(F.sort_array(F.collect_list(member)).alias("_in"))
    members = (docs.select("doc_id", F.transform("_in", lambda m: F.struct(m["band_no"], m["_bucket"])).alias("_all"), F.inline("_in"))
               .withColumn("_c", F.pmod(F.xxhash64("doc_id"), F.col("_k")).cast("int")))
    key = ["band_no", "_bucket"]
    left = members.select(*key, F.col("_c").alias("_ca"),
                          F.explode(F.sequence(F.col("_c"), F.col("_k") - 1)).alias("_cb"),
                          F.col("doc_id").alias("_a"), F.col("_all").alias("_in_a"))
    right = members.select(*key, F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_ca"),
                           F.col("_c").alias("_cb"), F.col("doc_id").alias("_b"), F.col("_all").alias("_in_b"))
    joined = left.join(large(right), [*key, "_ca", "_cb"])
    same_chunk = F.col("_ca") == F.col("_cb")
    keep = F.when(same_chunk, F.col("_a") < F.col("_b")).otherwise(F.col("_a") != F.col("_b"))
    shared = joined.filter(keep).withColumn("_shared", F.array_intersect("_in_a", "_in_b"))
    return (shared.filter(F.col("_shared")[0]["band_no"] == F.col("band_no"))
            .select(F.least("_a", "_b").alias("id1"), F.greatest("_a", "_b").alias("id2"), F.size("_shared").alias("n_bands")))


def _pair_signatures(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    s1 = signatures.select(F.col("doc_id").alias("id1"), F.col("signature").alias("_s1"))
    s2 = signatures.select(F.col("doc_id").alias("id2"), F.col("signature").alias("_s2"))
    return pairs.join(s1, "id1", "left").join(s2, "id2", "left")


def equal_mask(s1: Column, s2: Column, length: int = NUM_HASHES) -> Column:
    """A long whose bit i is set when the two signatures agree at value i (null if either is missing)."""
    bits = [F.when(F.get(s1, i) == F.get(s2, i), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i in range(length)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return F.when(s1.isNotNull() & s2.isNotNull(), mask)


def band_hit(mask: Column, bands: int, rows: int) -> Column:
    """1 when some band has all ``rows`` bits of ``mask`` set, else 0 (also for a null mask)."""
    full = (1 << rows) - 1
    hits = [F.shiftright(mask, b * rows).bitwiseAND(F.lit(full)) == F.lit(full) for b in range(bands)]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return F.coalesce(any_hit, F.lit(False)).cast("int")


def pair_predictions(pairs: DataFrame, signatures: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(pair_id, predicted)``: 1 when both sides have a signature and agree on a whole band."""
    joined = _pair_signatures(pairs, signatures)
    mask = equal_mask(F.col("_s1"), F.col("_s2"), bands * rows)
    return joined.select("pair_id", band_hit(mask, bands, rows).alias("predicted"))


def pair_masks(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs with the bit mask of agreeing signature values (null when a side has no signature)."""
    joined = _pair_signatures(pairs, signatures)
    return joined.withColumn("mask", equal_mask(F.col("_s1"), F.col("_s2"))).drop("_s1", "_s2")


def pair_jaccard(pairs: DataFrame) -> DataFrame:
    """``(pair_id, jaccard)`` of the two sides' normalised token sets (stop words kept)."""
    a = tf.tokenize(tf.normalize(F.col("text1")))
    b = tf.tokenize(tf.normalize(F.col("text2")))
    return pairs.select("pair_id", tf.token_set_jaccard(a, b).alias("jaccard"))


def jaccard_labels(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(pair_id, label)``: 1 when the token Jaccard is strictly above ``threshold``."""
    return pair_jaccard(pairs).select(
        "pair_id", F.coalesce((F.col("jaccard") > F.lit(threshold)), F.lit(False)).cast("int").alias("label"))


def pair_char_jaccard(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(pair_id, jaccard, label)`` over the sets of code points of the raw texts."""
    j = tf.token_set_jaccard(tf.code_points(F.col("text1")), tf.code_points(F.col("text2")))
    return pairs.select("pair_id", j.alias("jaccard")).withColumn(
        "label", F.coalesce(F.col("jaccard") > F.lit(threshold), F.lit(False)).cast("int"))


def near_duplicates(candidates: DataFrame, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Candidate pairs whose token-set Jaccard (stop words kept) is strictly above ``threshold``."""
    tokens = docs.select("doc_id", F.array_distinct(tf.tokenize(tf.normalize(F.col("text")))).alias("tokens"))
    t1 = tokens.select(F.col("doc_id").alias("id1"), F.col("tokens").alias("_t1"))
    t2 = tokens.select(F.col("doc_id").alias("id2"), F.col("tokens").alias("_t2"))
    scored = (candidates.join(large(t1), "id1", "left").join(large(t2), "id2", "left")
              .withColumn("jaccard", tf.token_set_jaccard(F.coalesce("_t1", F.array().cast("array<string>")),
                                                          F.coalesce("_t2", F.array().cast("array<string>")))))
    return scored.filter(F.col("jaccard") > F.lit(threshold)).select("id1", "id2", "n_bands", "jaccard")


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(doc_id, group_id, group_size)`` of the connected components of undirected ``(id1, id2)`` edges.

    Label propagation with pointer jumping: each vertex takes the smallest label among itself and
    its neighbours, then the label of its label. Every round is a join and a ``min`` aggregate
    (map-side combined, so a vertex with many edges is no hot spot), cut from the previous lineage
    by a checkpoint. Labels only ever fall, so the rounds end; they stop when no label changes.
    """
    und = edges.select(F.col("id1").alias("src"), F.col("id2").alias("dst")).union(
        edges.select(F.col("id2").alias("src"), F.col("id1").alias("dst"))).filter(F.col("src") != F.col("dst"))
    und = cut_lineage(und.distinct())
    labels = cut_lineage(und.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label"))
                         .withColumnRenamed("src", "v"))
    while True:
        via_edges = (und.join(large(labels.withColumnRenamed("v", "dst").withColumnRenamed("label", "nl")), "dst")
                     .groupBy("src").agg(F.min("nl").alias("nl")).withColumnRenamed("src", "v"))
        stepped = (labels.join(large(via_edges), "v", "left")
                   .select("v", F.col("label").alias("_old"), F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (stepped.alias("a").join(large(stepped.alias("b")), F.col("a.label") == F.col("b.v"), "left")
                  .select(F.col("a.v").alias("v"), F.col("a._old").alias("_old"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = cut_lineage(jumped)
        changed = jumped.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(large(sizes), "label")
            .select(F.col("v").alias("doc_id"), F.col("label").alias("group_id"), "group_size"))


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Pairs labelled 0 whose questions are connected by pairs labelled 1.

    ``(pair_id, id1, id2, set_id, set_size, direct)``: the connected set's smallest question and size, and whether a
    pair of the same two questions is labelled 1. A question compared with itself is always listed.
    """
    linked = pairs.filter("is_duplicate = 1").select(F.least("id1", "id2").alias("low"), F.greatest("id1", "id2").alias("high")).distinct()
    sets = connected_groups(linked.select(F.col("low").alias("id1"), F.col("high").alias("id2")))
    side = lambda n: sets.select(F.col("doc_id").alias(f"id{n}"), F.col("group_id").alias(f"_set{n}"), F.col("group_size").alias(f"_size{n}"))
    apart = pairs.filter("is_duplicate = 0").select("pair_id", "id1", "id2").join(side(1), "id1", "left").join(side(2), "id2", "left")
    set_id = F.coalesce("_set1", "id1")
    same = apart.filter(set_id == F.coalesce("_set2", "id2"))
    direct = linked.withColumn("_direct", F.lit(True))
    found = same.withColumns({"low": F.least("id1", "id2"), "high": F.greatest("id1", "id2")}).join(direct, ["low", "high"], "left")
    return found.select("pair_id", "id1", "id2", set_id.alias("set_id"), F.coalesce("_size1", F.lit(1)).cast("long").alias("set_size"),
                        F.coalesce("_direct", F.lit(False)).alias("direct"))


def pair_term_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(pair_id, common, together)``: sizes of intersection and union of the two questions' ``terms``."""
    side = lambda n: sets.select(F.col("doc_id").alias(f"id{n}"), F.col("terms").alias(f"_t{n}"))
    joined = pairs.select("pair_id", "id1", "id2").join(side(1), "id1", "left").join(side(2), "id2", "left")
    one, other = (F.coalesce(c, F.array().cast("array<int>")) for c in ("_t1", "_t2"))
    common = F.size(F.array_intersect(one, other))
    return joined.select("pair_id", common.alias("common"), (F.size(one) + F.size(other) - common).alias("together"))
