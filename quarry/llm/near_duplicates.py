"""Near-duplicate documents: a join of MinHash signatures on their coordinates, confirmed on whole shingle sets.

1. Each row gets a number of its own, so that null and repeated ids do no harm, and becomes the set of its word
   shingles. Rows with equal sets form one class, and only the class's row with the smallest id goes on.
2. A coordinate of a signature is a pair of minima over the set, under two hash functions. Two sets agree in it with a
   probability of their similarity squared, so linked documents agree in at least ``matches`` of them, all but certainly.
3. Documents are posted under coordinate-value pairs. A pair that only one document has is skipped at
   once. Of the others a document needs only its rarest: if two documents agree in ``matches`` places, they
   meet under one of them even when each leaves out its ``matches - 1`` most frequent (prefix filter).
4. A few lists of each document are cut into parts, and the whole sets in a part compared all at once. That connects groups of copies,
   and tells which documents are kin, that is, similar but not enough. Families of kin are joined where their first members in a list match.
5. What is left are kin in different groups, compared in blocks, and documents that meet in a list but are not
   kin yet: their signatures are compared, and above the match threshold their whole sets.

Every pair that could connect two groups is tested; pairs within a connected group are skipped, and only
links are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import large, scratch_dir, ship_package
from .workers import keep

COORDINATES = 32
MISSED = 1e-5  # chance that a pair at the similarity threshold is below the match threshold
BLOCK = 256  # documents compared with each other at once, about
LISTS = 2  # lists of a document whose parts are compared at first
KIN = 0.3  # similarity from which documents are kin; low, so that a family is found from a few lists
_BASE = 0x5851F42D4C957F2D
_SPAN = 1 << 20  # bytes of text hashed at once, unless one text is longer


def match_threshold(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """The most matches that two sets of this similarity reach with probability ``1 - missed`` at least."""
    chance, total, matches = (1 - similarity) ** coordinates, 0.0, 0
    while total + chance <= missed:
        total += chance
        chance *= (coordinates - matches) / (matches + 1) * similarity / (1 - similarity)
        matches += 1
    return max(1, matches)


class Shingler:
    """Hashes words and shingles of texts with numpy.

    A word's hash is a polynomial over random numbers for its bytes, read off running sums over the text.
    """

    def __init__(self, words: int):
        self.words = words
        rng = np.random.default_rng(11)
        self.of_byte = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.of_byte[65:91] = self.of_byte[97:123]  # capitals count as small letters
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.scale = rng.integers(0, 1 << 32, (2 * COORDINATES, 1), dtype=np.uint32) | np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, (2 * COORDINATES, 1), dtype=np.uint32)
        self.grow(_SPAN)

    def grow(self, size: int) -> None:
        steps = np.full((2, size + 1), _BASE, np.uint64)
        steps[1] = pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        self.powers, self.inverse = np.multiply.accumulate(steps, axis=1)

    def word_hashes(self, raw: bytes) -> np.ndarray:
        text = np.frombuffer(raw, np.uint8)
        if len(text) >= len(self.powers):
            self.grow(2 * len(text))
        inside = np.concatenate([[False], ~self.space[text], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.of_byte[text] * self.powers[: len(text)], out=sums[1:])
        return self.mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    @staticmethod
    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
        return x ^ (x >> np.uint64(33))

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingles of a text; fewer words than a shingle has make one together."""
        words = self.word_hashes(text.encode("utf-8", "replace")) if text else np.zeros(0, np.uint64)
        if not len(words):
            return words
        width = min(self.words, len(words))
        count = len(words) - width + 1
        key = np.full(count, width, np.uint64)
        for i in range(width):
            key = key * np.uint64(_BASE) + words[i:i + count]
        return np.unique(self.mix(key))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        low = shingles.astype(np.uint32)
        lowest = np.full(2 * COORDINATES, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 4096):
            lowest = np.minimum(lowest, (low[at:at + 4096] * self.scale + self.shift).min(1))
        return lowest[::2] * np.uint32(0x9E3779B1) ^ lowest[1::2]


def describe(docs: DataFrame, words: int, with_sets: bool) -> DataFrame:
    """For ``doc``, ``id`` and ``text``: ``doc``, ``n`` (size of its shingle set), and either ``id``, ``same`` and ``signature`` or the ``shingles``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = keep(f"shingles of {words}", lambda: Shingler(words))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [shingler.shingles(t.as_py()) for t in part.column(1)]
                sizes = pa.array(list(map(len, sets)), pa.int64())
                if with_sets:
                    columns = [pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
                else:
                    columns = [part.column(2), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                               pa.array([shingler.signature(s).view(np.int32) for s in sets], pa.list_(pa.int32()))]
                names = ["doc", "n", *(["shingles"] if with_sets else ["id", "same", "signature"])]
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, *columns], names=names)

    rows = docs.select("doc", "text", *([] if with_sets else ["id"]))
    return rows.mapInArrow(run, "doc long, n long, " + ("shingles array<long>" if with_sets else "id long, same binary, signature array<int>"))


def components(edges: DataFrame, store) -> DataFrame:
    """``doc`` and ``component``, the smallest id it is connected with, for both ends of each edge (``a``, ``b``).

    Each round, a document takes the smallest label around it, and then that label's own. ``store`` writes a table
    and reads it back.
    """
    both = store(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = store(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("doc"), F.least("a", "near").alias("component")))
    while True:
        near = (both.join(large(labels.withColumnRenamed("doc", "b")), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "doc"))
        stepped = labels.join(large(near), "doc").select("doc", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        far = labels.select(F.col("doc").alias("component"), F.col("component").alias("far"))
        labels = store(stepped.join(large(far), "component", "left").select(
            "doc", "old", F.least("component", F.coalesce("far", "component")).alias("component")))
        if labels.filter("old != component").isEmpty():
            return labels.select("doc", "component")
        labels = labels.select("doc", "component")


def agreement(one: Column, other: Column) -> Column:
    """The number of coordinates in which two signatures agree."""
    return F.aggregate(F.zip_with(one, other, lambda x, y: (x == y).cast("int")), F.lit(0), lambda a, x: a + x)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    sizes = np.array(list(map(len, sets)))
    columns, place = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.bincount(place, minlength=len(columns)) > 1  # others are in no intersection
    kept = held[place]
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[kept]
    place = (np.cumsum(held) - 1).astype(np.int32)[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    counts = np.diag(sizes).astype(np.float32)
    for at in range(0, int(held.sum()), 4096):
        some = slice(*np.searchsorted(place, [at, at + 4096]))
        member = np.zeros((len(sizes), 4096), np.float32)
        member[owner[some], place[some] - at] = 1
        counts += member @ member.T
    np.fill_diagonal(counts, sizes)
    return counts


def links_of_blocks(members: DataFrame, keys: list[str], top: int, bottom: int) -> DataFrame:
    """Compare the ``shingles`` of all documents with equal ``keys``: edges ``a``, ``b`` and ``linked``.

    Each document gets one edge to the first one it is linked with, directly or through others in the block, and
    likewise to the first of its kin. ``side`` 0 and 1 are compared with each other, or 2 with itself.
    """
    def first_of_group(near: np.ndarray) -> np.ndarray:
        label = np.arange(len(near))
        while True:
            lower = np.minimum(label, np.where(near, label[None, :], len(near)).min(1))
            lower = lower[lower]
            if (lower == label).all():
                return label
            label = lower

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc")
        ids, sets, side = frame["doc"].to_numpy(), list(frame["shingles"]), frame["side"].to_numpy()
        found = []
        if len(ids) > 1:
            size = np.array(list(map(len, sets)), np.float64)
            common = common_counts(sets).astype(np.float64)
            both = size[:, None] + size
            for linked, near in ((True, common * (bottom + top) >= both * top), (False, common * (1 + KIN) >= both * KIN)):
                near &= (side[:, None] != side) | (side == 2)
                first = first_of_group(near)
                moved = np.flatnonzero(first != np.arange(len(ids)))
                found.append(pd.DataFrame({"a": ids[first[moved]], "b": ids[moved], "linked": linked}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "linked": []})

    return members.groupBy(*keys).applyInPandas(run, "a long, b long, linked boolean")


def numbered(docs: DataFrame) -> DataFrame:
    """Store the rows of ``docs``, each as a struct ``row`` with a unique number ``doc``."""
    path = f"{scratch_dir(docs.sparkSession, 'numbered-documents')}/rows"
    docs.select(F.monotonically_increasing_id().alias("doc"), F.struct(*docs.columns).alias("row")) \
        .write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more, links of links included.

    Returns for each row ``id_col``, ``n_shingles`` (size of its set), ``component_id`` (the smallest id in its group)
    and ``kept`` (true for one row of each group, which has that id). Words are what stands between ASCII white spaces, A-Z
    in lower case. A null, empty or blank text has an empty set and is linked with nothing. Ids are whole numbers; they
    may be null, which counts as larger than all others, or repeated.
    """
    found = group_rows(numbered(docs.select(id_col, text_col)), words, similarity, id_col, text_col)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def group_rows(stored: DataFrame, words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """The groups of ``near_duplicates`` for ``numbered`` rows: ``doc``, ``id``, ``n_shingles``, ``component_id`` and ``kept``."""
    spark = stored.sparkSession
    folder, written = scratch_dir(spark, "near-duplicates"), []

    def store(frame: DataFrame) -> DataFrame:
        written.append(path := f"{folder}/{len(written)}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    level = Fraction(similarity).limit_denominator(1000)
    top, bottom = level.numerator, level.denominator
    matches = match_threshold(similarity ** 2)
    docs = stored.select("doc", F.col("row")[id_col].cast("long").alias("id"), F.col("row")[text_col].alias("text"))
    rows = store(describe(docs, words, False))
    no_id = F.col("id").isNull().alias("no_id")
    classes = store(rows.filter("n > 0").groupBy("same").agg(F.min(F.struct(no_id, "id", "doc", "n", "signature")).alias("first"))
                    .select("same", "first.*"))
    key = ["place", "value"]
    posts = classes.select("doc", F.posexplode("signature").alias(*key))
    shared = posts.groupBy(key).agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    listed = (posts.join(large(shared), key).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("holders", *key))).alias("posts"))
              .filter(F.size("posts") >= matches))
    prefix = store(listed.select("doc", F.slice("posts", F.lit(1), F.size("posts") - (matches - 1)).alias("posts")))
    sets = store(describe(docs.join(large(prefix.select("doc")), "doc", "left_semi"), words, True))

    # the sets in a few lists of each document, long lists in parts
    chosen = prefix.select("doc", F.explode(F.slice(F.sort_array("posts", False), 1, LISTS)).alias("post")).select("doc", "post.*")
    part = F.pmod(F.xxhash64("doc", "place"), F.ceil(F.col("holders") / BLOCK))
    beside = chosen.select("doc", *key, part.alias("part"), F.lit(2).alias("side")).join(large(sets), "doc")
    edges = store(links_of_blocks(beside, [*key, "part"], top, bottom))

    def matching(members: DataFrame, *also: Column) -> DataFrame:
        """Pairs of ``members`` that meet in a list, are not kin, and agree in enough coordinates."""
        open_lists = members.groupBy(key).agg(F.min("kin").alias("low"), F.max("kin").alias("high")).filter("low < high").select(key)
        signed = members.join(large(open_lists), key).join(large(classes.select("doc", "n", "signature")), "doc")
        one, other = (signed.select(*key, *(F.col(c).alias(f"{c}_{s}") for c in ("doc", "n", "signature", "kin"))) for s in "ab")
        apart = [one[c] == other[c] for c in key] + [
            F.col("kin_a") < F.col("kin_b"), *also, agreement(F.col("signature_a"), F.col("signature_b")) >= matches]
        return one.join(large(other), apart)

    # families of kin; two of them are one if their first members in a list match
    groups = components(edges.filter("linked"), store).withColumnRenamed("component", "linked_with")
    kin = components(edges, store).withColumnRenamed("component", "kin")
    placed = prefix.select("doc", F.explode("posts").alias("post")).select("doc", *(f"post.{c}" for c in key))
    placed = store(placed.join(large(kin), "doc", "left").select("doc", *key, F.coalesce("kin", "doc").alias("kin")))
    met = matching(placed.groupBy(*key, "kin").agg(F.min("doc").alias("doc")))
    merged = components(met.select(F.col("kin_a").alias("a"), F.col("kin_b").alias("b")), store).withColumnRenamed("doc", "kin")
    placed = store(placed.join(large(merged), "kin", "left").select("doc", *key, F.coalesce("component", "kin").alias("kin")))

    # kin that are not connected yet, in blocks
    kin = store(placed.select("doc", "kin").distinct().join(large(groups), "doc", "left")
                .select("doc", "kin", F.coalesce("linked_with", "doc").alias("linked_with")))
    split = kin.groupBy("kin").agg(F.count(F.lit(1)).alias("members"), F.countDistinct("linked_with").alias("parts")).filter("parts > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = kin.join(large(split), "kin").select("doc", "kin", blocks.alias("blocks"), F.pmod(F.xxhash64("doc"), blocks).cast("int").alias("block"))
    pairs = mine.select("doc", "kin", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    side = F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
    pairs = pairs.select("doc", "kin", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), side.alias("side"))
    inside = links_of_blocks(pairs.join(large(sets), "doc"), ["kin", "one", "two"], top, bottom).filter("linked")

    # documents that meet in a list and are not kin
    met = matching(placed, F.least("n_a", "n_b") * bottom >= F.greatest("n_a", "n_b") * top)
    met = store(met.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct())
    few = store(sets.join(large(met.select(F.explode(F.array("a", "b")).alias("doc")).distinct()), "doc"))
    with_sets = met.join(large(few.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))), "a") \
        .join(large(few.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))), "b")
    across = with_sets.filter(F.size(F.array_intersect("of_a", "of_b")) * (bottom + top) >= (F.col("n_a") + F.col("n_b")) * top)
    links = edges.filter("linked").select("a", "b").unionAll(inside.select("a", "b")).unionAll(across.select("a", "b"))
    labels = components(links, store)

    # the row with the smallest id stands for its group
    home = classes.join(large(labels), "doc", "left").select(
        "same", F.coalesce("component", "doc").alias("component"), F.struct("no_id", "id", "doc").alias("first"))
    home = home.join(large(home.groupBy("component").agg(F.min("first").alias("top"))), "component").select("same", "top")
    found = rows.join(large(home), (rows["same"] == home["same"]) & (rows["n"] > 0), "left")
    return found.select("doc", "id", F.col("n").alias("n_shingles"), F.coalesce("top.id", "id").alias("component_id"),
                        F.coalesce(F.col("top.doc") == F.col("doc"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows without near-duplicates, and of each group of near-duplicates one row with the smallest id."""
    stored = numbered(docs)
    path = f"{scratch_dir(docs.sparkSession, 'dropped-documents')}/rows"
    group_rows(stored, words, similarity, id_col, text_col).filter(~F.col("kept")).select("doc").write.parquet(path)
    return stored.join(large(docs.sparkSession.read.parquet(path)), "doc", "left_anti").select("row.*")
