"""Removal of posts that were deleted on the forum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.sources.catalog import broadcast_if_small

#: What the forum puts in place of a deleted post's text.
MARKERS = ["[deleted]", "[removed]"]


def deleted_posts(raw_posts: DataFrame) -> DataFrame:
    """Posts whose latest landing holds a marker: ``post_id``, ``marker``, ``deleted_since`` and ``post_rows``.

    A post is deleted since the first of the landings from which on all hold a
    marker.  That needs the last landing with a text, found first for all posts;
    only rows of deleted posts are read for the rest.
    """
    rows = raw_posts.select(F.col("id").alias("post_id"), "selftext", "fetched_at")
    marked = F.coalesce(F.col("selftext").isin(MARKERS), F.lit(False))
    posts = rows.groupBy("post_id").agg(
        F.max_by("selftext", F.struct("fetched_at", "selftext")).alias("marker"),
        F.max(F.when(~marked, F.col("fetched_at"))).alias("last_text"),
        F.count(F.lit(1)).alias("post_rows"),
    )
    gone = broadcast_if_small(posts.where(F.col("marker").isin(MARKERS)))
    since = rows.where(marked).join(gone, "post_id").where("last_text is null or fetched_at > last_text")
    return since.groupBy("post_id").agg(
        F.first("marker").alias("marker"), F.min("fetched_at").alias("deleted_since"), F.first("post_rows").alias("post_rows")
    )


def purge(table: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows of deleted posts; all others stay as they are, rows without a post too."""
    return table.join(broadcast_if_small(deleted.select(F.col("post_id").alias(key))), key, "left_anti").select(table.columns)


def purge_report(deleted: DataFrame, outputs: DataFrame, replies: DataFrame) -> DataFrame:
    """``deleted`` with the number of their classifier outputs and persona replies."""
    report = deleted
    for name, table in (("score_rows", outputs), ("reply_rows", replies)):
        report = report.join(table.groupBy("post_id").agg(F.count(F.lit(1)).alias(name)), "post_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("score_rows", "reply_rows")]
    return report.select("post_id", "marker", "deleted_since", "post_rows", *counts)
