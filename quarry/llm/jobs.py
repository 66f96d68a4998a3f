"""Jobs that apply the operators of this package to a folder of Parquet tables.

Each takes a session and the folder, reads its whole table and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, centroids, cover_tree, divergence, huffman, language, mixing, near_duplicates, neighbours, packing, quality, secrets,
               toxicity)
from ..session import scratch_dir
from .samples import fold

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2  # documents kept out of training: this remainder of this many folds
LABEL_FOLDS, LABEL_HELD_OUT = 5, 0


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and checksums of ids and decoded text."""
    return bpe.encode_texts(read_documents(spark, folder))


def train_language(spark: SparkSession, folder: str):
    """The language model, from documents outside the held-out fold."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return language.fit_language_model(docs.filter(fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, its score, the share of each language, and whether the document was held out."""
    found = language.identify(read_documents(spark, folder), train_language(spark, folder))
    held_out = (fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "shares")


def train_quality(spark: SparkSession, folder: str):
    """The quality model, from labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT)
    return quality.fit_quality_model(labels, read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, whether it is good enough to keep, and whether it was held out."""
    scored = quality.score_quality(read_documents(spark, folder), train_quality(spark, folder))
    held_out = (fold("doc_id", LABEL_FOLDS) == LABEL_HELD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and offensive passages of every document, and whether the document was held out."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(labels, docs))
    held_out = (fold("doc_id", LABEL_FOLDS) == LABEL_HELD_OUT).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out, "score", predicted, "spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with the sequence, and the place in it, that best-fit packing gives them.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit integers.
    """
    return packing.pack(packing.cut_documents(read_documents(spark, folder), keep_ids=False))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to a token file and read it back: place, length and checksum of each document."""
    path = scratch_dir(spark, "token-file")
    huffman.write_token_file(read_documents(spark, folder), path)
    return huffman.read_token_file(spark, path)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, over shingles of two words, and the one to keep of each."""
    return near_duplicates.near_duplicates(read_documents(spark, folder), words=2, similarity=0.8)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts and a checksum of those of known form, and all spans."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_random_strings(docs))
    known = [secrets.ASSIGN, secrets.ACCESS, secrets.HEX]
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in known),
                        F.sha2(secrets.listed(*known), 256).alias("base_sha256"),
                        secrets.listed(*secrets.KINDS).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products, in whole numbers, of every hundredth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return cover_tree.highest_products(vectors, F.col("vec_id") % 100 == 0, 10)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3 and so on over again."""
    return mixing.mix(read_documents(spark, folder))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For every source of each language, how far it is from the others and which terms it uses more than the language does."""
    return divergence.audit(read_documents(spark, folder))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a checksum of its centroid."""
    found = centroids.cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
