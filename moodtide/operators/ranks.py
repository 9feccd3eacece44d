"""Exact order statistics per group without putting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtide.sources.catalog import broadcast_if_small


def ranked_within_groups(df: DataFrame, groups: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Adds ``_rank`` (1-based position by ``order`` within each group) and ``_n`` (group size).

    ``bucket`` cuts a group into consecutive ranges of its order, such as the
    day of a time: it must be computed from the first order column and never
    fall where that rises; null comes first.  Rows are numbered within their
    bucket, and a small table of bucket sizes says how many rows come before.
    ``order`` must make rows unique within a group.
    """
    cut = df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(1 << 62))))
    counts = cut.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*groups)).alias("_n"),
    )
    within = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    return (
        cut.withColumn("_rank", within.cast("long"))
        .join(broadcast_if_small(offsets), [*groups, "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .drop("_bucket", "_before")
    )


def lower_median(df: DataFrame, groups: list[str], value: str, tiebreak: str, width: float = 3600) -> DataFrame:
    """Exact lower median of ``value`` per group: the ``floor((n - 1) / 2) + 1``-th smallest.

    Values are numbered in ranges of ``width``.
    """
    ranges = F.floor(F.col(value) / width)
    r = ranked_within_groups(df.select(*groups, value, tiebreak), groups, [value, tiebreak], ranges)
    return r.where(F.col("_rank") == F.floor((F.col("_n") - 1) / 2) + 1).select(*groups, F.col(value).alias("median"))
