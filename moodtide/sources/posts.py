"""Landed forum posts: projection, latest landing per post, upsert and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.sources.lasting import LastingTable
from moodtide.sources.tables import RAW_POSTS

FORUM_SITE = "https://reddit.com"

POST_COLUMNS = ["post_id", "subreddit", "title", "body", "num_comments", "created_at", "reddit_url", "external_url"]


def normalize_posts(raw_posts: DataFrame) -> DataFrame:
    """Project landed rows into the post schema, one row per landing.

    ``created_utc`` (epoch seconds) becomes an instant, the permalink gets the
    site prefix, and title and body are kept exactly as stored.
    """
    return raw_posts.select(
        F.col("id").alias("post_id"),
        "subreddit",
        "title",
        F.col("selftext").alias("body"),
        "num_comments",
        F.timestamp_micros(F.round(F.col("created_utc") * 1_000_000).cast("long")).alias("created_at"),
        F.concat(F.lit(FORUM_SITE), F.col("permalink")).alias("reddit_url"),
        F.col("url").alias("external_url"),
        "fetched_at",
    )


def split_valid_posts(raw_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``) of landed posts."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("created_utc").isNull() | F.isnan("created_utc"), F.lit("null_created_utc"))
        .when(F.col("fetched_at").isNull(), F.lit("null_fetched_at"))
    )
    tagged = raw_posts.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _landing_aggregate(posts: DataFrame, landings: F.Column, columns: list[str] | None = None) -> DataFrame:
    keep = [c for c in (columns or POST_COLUMNS) if c != "post_id"]
    order = [c for c in ("fetched_at", "num_comments", "title", "body") if c in posts.columns]
    latest = F.max_by(F.struct(*keep), F.struct(*order))
    return posts.groupBy("post_id").agg(
        latest.alias("p"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("fetched_at"),
        landings.alias("landings"),
    ).select("post_id", "p.*", "first_fetched_at", "fetched_at", "landings")


def ingest_posts(raw_posts: DataFrame) -> DataFrame:
    """One row per post id holding its latest landing.

    Adds ``first_fetched_at``, ``fetched_at`` (latest) and ``landings`` (raw
    rows of the id, exact repeats counted).  Grouping aggregates partially on
    the map side, so an id that fills a large share of the rows (a pinned
    thread) is reduced to one row per input partition before the shuffle.
    """
    posts = normalize_posts(raw_posts).withColumn("first_fetched_at", F.col("fetched_at"))
    return _landing_aggregate(posts, F.count(F.lit(1)))


def upsert_posts(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge an aggregated batch (as from :func:`ingest_posts`) into a posts table.

    The newer ``fetched_at`` wins the post's values, first and last landing
    times widen, and landing counts add up.
    """
    both = table.unionByName(batch)
    return _landing_aggregate(both, F.sum("landings"))


class PostTable:
    """A lasting posts table: the latest landing of every post, and how often each landed.

    Landings are counted apart from the posts, by post and landing time, so that
    rows which come again in a later batch don't count again. Of exact repeats
    the batch with the most counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        post = ingest_posts(spark.createDataFrame([], RAW_POSTS)).drop("landings").schema
        landing = spark.createDataFrame([], "post_id string, landed_at timestamp, copies long").schema
        newest = lambda rows: _landing_aggregate(rows, F.count(F.lit(1))).drop("landings")
        most = lambda rows: rows.groupBy("post_id", "landed_at").agg(F.max("copies").alias("copies"))
        self.posts = LastingTable(spark, f"{path}/posts", post, newest)
        self.landings = LastingTable(spark, f"{path}/landings", landing, most)

    def apply(self, batch: str, raw_posts: DataFrame) -> None:
        """Merge landed rows in; a batch merged before changes nothing, nor do its rows in a later one."""
        self.posts.apply(batch, ingest_posts(raw_posts))
        copies = raw_posts.groupBy(F.col("id").alias("post_id"), F.col("fetched_at").alias("landed_at")).agg(F.count(F.lit(1)).alias("copies"))
        self.landings.apply(batch, copies)

    def read(self) -> DataFrame:
        """One row per post in the shape of :func:`ingest_posts`."""
        landings = self.landings.read().groupBy("post_id").agg(F.sum("copies").alias("landings"))
        return self.posts.read().join(landings, "post_id")


def first_posts(raw_posts: DataFrame, columns: list[str]) -> DataFrame:
    """``post_id``, ``columns`` and ``fetched_at`` of every post's first landing."""
    posts = normalize_posts(raw_posts)
    first = F.min_by(F.struct(*columns, "fetched_at"), F.struct("fetched_at", "num_comments", "title", "body"))
    return posts.groupBy("post_id").agg(first.alias("f")).select("post_id", "f.*")


def latest_posts(raw_posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per post id, the values of its latest landing (post schema plus ``fetched_at`` and ``first_fetched_at``).

    ``columns`` limits the carried post columns, so the scan reads only those
    (the latest-landing struct is opaque to column pruning).
    """
    cols = ["post_id", *[c for c in (columns or POST_COLUMNS) if c != "post_id"]]
    posts = normalize_posts(raw_posts).select(*cols, "fetched_at")
    return posts.groupBy("post_id").agg(
        F.max_by(F.struct(*cols[1:]), F.struct("fetched_at", *[c for c in ("num_comments", "title", "body") if c in cols])).alias("p"),
        F.max("fetched_at").alias("fetched_at"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select("post_id", "p.*", "fetched_at", "first_fetched_at")
