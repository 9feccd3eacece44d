"""Named corpus jobs over landed tables; each takes (spark, root of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import alignment, decontaminate, jaccard, mixing, neighbours, pages, pii, quality, recompress, repeats, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned without the held-out quarter."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned without the held-out third."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document for the training mix."""
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return mixing.mix_sources(_table(spark, root, "documents")).select(*columns)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_report(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return jaccard.link_documents(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(_table(spark, root, "pages"))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return recompress.remove_repeated_words(_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers (files in the folder TOKENIZER_DIR names) fit together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(_table(spark, root, "documents"), *files)
