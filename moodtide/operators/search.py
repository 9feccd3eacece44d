"""Asset membership of posts: term search, first-search de-duplication and term statistics.

A post belongs to an asset when it was posted in one of the asset's forums and
one of the asset's search terms occurs in it as whole tokens: title and body
are lower-cased, every run of characters other than ``a-z``, ``0-9`` and ``$``
becomes one space, and the padded term must occur in the padded text.  So
``sol`` misses ``solution`` while ``$sol`` and two-word phrases match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtide.functions.columns import search_term_pattern, search_text, utc_date
from moodtide.operators.ranks import ranked_within_groups
from moodtide.sources.catalog import broadcast_if_small


def match_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (post, asset, subreddit, term) match.

    ``posts`` needs ``subreddit``, ``title`` and ``body``; ``catalog`` is the
    output of :func:`moodtide.sources.catalog.asset_catalog`.  The catalog is
    joined by forum name behind a size check, so the posts are never shuffled
    here and a forum holding most posts costs no skew; the normalised text is
    computed once per post, before the join.
    """
    cat = broadcast_if_small(
        catalog.select(
            "asset",
            "subreddit",
            "subreddit_pos",
            "search_term",
            "term_pos",
            search_term_pattern("search_term").alias("_term_pattern"),
        )
    )
    with_text = posts.withColumn("_search_text", search_text("title", "body"))
    return (
        with_text.join(cat, "subreddit")
        .where(F.col("_search_text").contains(F.col("_term_pattern")))
        .drop("_search_text", "_term_pattern")
    )


def first_search(matches: DataFrame, carry: list[str]) -> DataFrame:
    """Keep each (asset, post) once, under its first search.

    First means the asset's earliest-listed forum, then its earliest-listed
    term.  ``carry`` lists per-post columns to keep.  All matches of a post sit
    in one input partition after :func:`match_posts`, so the partial
    aggregation reduces them to one row before any shuffle.
    """
    first = F.min(F.struct("subreddit_pos", "term_pos", "search_term", "subreddit", *carry))
    return matches.groupBy("asset", "post_id").agg(first.alias("f")).select(
        "asset", "post_id", *[F.col(f"f.{c}").alias(c) for c in ["subreddit", "search_term", *carry]]
    )


def limit_matches(matches: DataFrame, as_of=None, row_limit: int | None = None, window_days: int | None = 30) -> DataFrame:
    """Matches created within ``window_days`` before ``as_of``, newest ``row_limit`` per (asset, forum, term).

    Adds ``rank`` (1 = newest, ties to the smaller post id).  With a limit,
    Spark runs the top-k per group before the shuffle; without one the ranks
    come from a distributed rank, so a dominant (forum, term) pair is never
    sorted in one task.
    """
    m = matches
    if window_days is not None and as_of is not None:
        # The window is an exact duration (days of 24 hours), not calendar days
        # in the session zone, so a daylight-saving change does not move it.
        end_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
        start_us = end_us - F.lit(int(window_days) * 86_400_000_000)
        created_us = F.unix_micros("created_at")
        m = m.where((created_us >= start_us) & (created_us <= end_us))
    if row_limit is None:
        keyed = m.withColumn("_newest_first", -F.unix_micros("created_at"))
        return (
            ranked_within_groups(keyed, ["asset", "subreddit", "search_term"], ["_newest_first", "post_id"], F.floor(F.col("_newest_first") / 86_400_000_000))
            .withColumnRenamed("_rank", "rank")
            .drop("_newest_first", "_n")
        )
    w = Window.partitionBy("asset", "subreddit", "search_term").orderBy(F.col("created_at").desc(), F.col("post_id"))
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= row_limit)


def search_posts(
    posts: DataFrame,
    catalog: DataFrame,
    as_of=None,
    row_limit: int | None = 100,
    window_days: int | None = 30,
) -> DataFrame:
    """Newest matching posts per (asset, subreddit, term) within ``window_days`` before ``as_of``.

    ``rank`` 1 is the newest; ties go to the smaller post id.  ``row_limit``
    None keeps every match; ``window_days`` None drops the time filter.
    """
    ranked = limit_matches(match_posts(posts, catalog), as_of, row_limit, window_days)
    return ranked.select("asset", "subreddit", "search_term", "post_id", "created_at", F.col("rank").cast("int"))


def union_dedup_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every matching post of each asset once, under its first search (no limit, no time window)."""
    carry = ["title", "body", "created_at", "num_comments"]
    return first_search(match_posts(posts, catalog), carry).select(
        "asset", "post_id", "subreddit", "search_term", *carry
    )


def asset_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (asset, post_id) memberships with the post's ``created_at`` and ``subreddit``."""
    return first_search(match_posts(posts, catalog), ["created_at"]).select("asset", "post_id", "subreddit", "created_at")


def cross_asset_posts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Posts that count toward two or more assets, with the sorted asset list."""
    members = asset_posts(posts, catalog)
    return (
        members.groupBy("post_id")
        .agg(F.first("subreddit").alias("subreddit"), F.sort_array(F.collect_set("asset")).alias("assets"))
        .withColumn("asset_count", F.size("assets").cast("int"))
        .where(F.col("asset_count") >= 2)
    )


def term_mention_counts(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct matching posts per (asset, search term, UTC day), and those with a non-empty body."""
    m = match_posts(posts, catalog).select(
        "asset",
        "search_term",
        utc_date("created_at").alias("day"),
        "post_id",
        (F.coalesce(F.length("body"), F.lit(0)) > 0).alias("has_body"),
    ).dropDuplicates(["asset", "search_term", "day", "post_id"])
    return m.groupBy("asset", "search_term", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("has_body").alias("with_body")
    )
