"""From raw documents to packed training sequences, in stages.

Each stage takes a session, the documents that the stage before has kept, and the folder of the
source tables, from which the classifiers learn. All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import jobs, language, near_duplicates, packing, quality, secrets
from quarry.session import scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language."""
    return language.keep_main_language(docs, jobs.train_language(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.keep_good(docs, jobs.train_quality(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and other random strings in the texts."""
    return secrets.mask_secrets(docs, secrets.fit_random_strings(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack these, with their token ids, into sequences of 2,048 tokens."""
    return packing.pack(packing.cut_documents(docs))


STAGES = [
    ("language_identification", identify_language),
    ("quality_filter", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_masking", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result, and the next one reads it again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
