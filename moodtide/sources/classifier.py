"""Landed batch-classifier outputs: label scores, the current score per post, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import label_to_score, nan_to_null

KNOWN_LABELS = ["positive", "negative", "neutral"]


def label_score(outputs: DataFrame) -> DataFrame:
    """Every output row with ``sentiment_score`` from its label, case ignored (no trimming)."""
    return outputs.select("post_id", "model", "scored_at", "label", label_to_score("label").alias("sentiment_score"))


def classifier_output_ingest(outputs: DataFrame) -> DataFrame:
    """One current baseline score per post: the row of latest ``scored_at`` wins.

    ``sentiment`` is the lower-cased label when it is a known one, else null;
    NaN confidence becomes null but a confidence is kept for an unknown label.
    ``rescored`` marks posts scored at more than one distinct time (exact
    repeats count once), computed as min != max to avoid a distinct aggregate.
    """
    latest = F.max_by(
        F.struct("model", "label", "confidence", "scored_at"),
        F.struct("scored_at", "model", "label", "confidence"),
    )
    agg = outputs.groupBy("post_id").agg(
        latest.alias("r"),
        (F.min("scored_at") != F.max("scored_at")).alias("rescored"),
    )
    lower = F.lower(F.col("r.label"))
    return agg.select(
        "post_id",
        F.col("r.model").alias("model"),
        F.col("r.scored_at").alias("scored_at"),
        F.col("r.label").alias("label"),
        F.when(lower.isin(*KNOWN_LABELS), lower).alias("sentiment"),
        label_to_score("r.label").alias("sentiment_score"),
        nan_to_null("r.confidence").alias("confidence"),
        "rescored",
    )


def fill_scores(current: DataFrame, others: DataFrame) -> DataFrame:
    """Current scores of :func:`classifier_output_ingest`, taken from ``others`` where a post has no usable one."""
    both = current.select("post_id", F.struct("*").alias("a")).join(others.select("post_id", F.struct("*").alias("b")), "post_id", "full")
    usable = F.when(F.col("a.sentiment_score").isNotNull(), F.col("a")).when(F.col("b.sentiment_score").isNotNull(), F.col("b"))
    return both.select(F.coalesce(usable, "a", "b").alias("s")).select("s.*")


def first_scores(outputs: DataFrame) -> DataFrame:
    """``post_id``, ``scored_at`` and ``sentiment_score`` of the earliest output with a known label, ties to the smaller model."""
    usable = outputs.withColumn("sentiment_score", label_to_score("label")).where("sentiment_score is not null")
    first = F.min_by(F.struct("scored_at", "sentiment_score"), F.struct("scored_at", "model", "label"))
    return usable.groupBy("post_id").agg(first.alias("f")).select("post_id", "f.*")


def classifier_label_audit(outputs: DataFrame) -> DataFrame:
    """Rows per (model, raw label), exact repeats once, with the score each label maps to."""
    distinct = outputs.dropDuplicates(["model", "post_id", "scored_at"])
    return distinct.groupBy("model", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(label_to_score("label")).alias("mapped_score"),
        F.count("error").alias("with_error"),
        F.count_if(F.isnan("confidence")).alias("nan_confidence"),
    ).select("model", "label", "rows", F.col("mapped_score").cast("int"), "with_error", "nan_confidence")


def classifier_failure_report(outputs: DataFrame) -> DataFrame:
    """Per model: rows with an error, with a null label and with an unknown label."""
    lower = F.lower("label")
    return outputs.dropDuplicates(["model", "post_id", "scored_at"]).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("error").alias("with_error"),
        F.count_if(F.col("label").isNull()).alias("null_label"),
        F.count_if(F.col("label").isNotNull() & ~lower.isin(*KNOWN_LABELS)).alias("unknown_label"),
    )
