"""Helpers shared by the corpus operators: stored intermediates and labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.sources.paths import new_run_dir

#: A word: a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage with data that every executor can reach, so a lost
    executor costs only its running tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Mark a stored table for broadcasting if its rows, written as JSON, stay below ``most_bytes``; else leave it."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def fold_of(key: str, folds: int) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most about ``max_rows`` labelled documents.

    Rows are drawn by a hash of the id, so every run draws the same ones.
    ``keep`` tells, from ``doc_id``, which rows may be used. The drawn labels
    are broadcast: their number is bounded by ``max_rows``.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & keep
    )
    total = usable.count()
    if total > max_rows:
        usable = usable.where(F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) < int((1 << 30) * max_rows / total))
    usable = usable.groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(usable), "doc_id")
