"""Prepares a text corpus for language-model training: raw documents in, token ids out.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.byte_bpe import RANK_FILE, ByteBPE
from wearline.llm.decontamination import drop_contaminated
from wearline.llm.ngram_join import without_near_copies
from wearline.llm.quality import good_documents
from wearline.llm.secrets import mask_secrets
from wearline.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id from each group of copies and near copies."""
    return without_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords and keys in the texts."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    bpe = ByteBPE(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"), bpe.round_trip("text").alias("tokens"))
    return encoded.select("doc_id", "lang", "source", F.size("tokens.ids").alias("n_tokens"), F.col("tokens.ids").alias("token_ids"),
                          (F.col("tokens.decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", hide_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
