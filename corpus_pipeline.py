"""From raw documents to a training mix: filter, de-duplicate, decontaminate, redact, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.decontaminate import drop_contaminated
from moodtide.llm.jaccard import one_of_each
from moodtide.llm.mixing import take_copies
from moodtide.llm.pii import redact
from moodtide.llm.quality import keep_good
from moodtide.llm.tables import saved


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return take_copies(docs)


STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark", drop_leaks),
    ("personal data", redact_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to ``documents``, each to what the one before it stored."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
