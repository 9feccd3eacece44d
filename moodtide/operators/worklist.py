"""Which posts need a classifier call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import compose_text, first_chars
from moodtide.operators.scoring import CLASSIFIER_CHARS
from moodtide.operators.search import match_posts
from moodtide.sources.classifier import KNOWN_LABELS
from moodtide.sources.posts import normalize_posts

#: Parts into which the landings of every post are dealt while they meet its last score.
PARTS = 16


def scoring_worklist(raw_posts: DataFrame, outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Posts of any asset without a usable score of their present text, with the first ``reason`` that applies.

    ``new``: never scored; ``failed``: the last call gave no known label;
    ``edited``: the first ``CLASSIFIER_CHARS`` characters differ from those of the
    landing that was current at the last call (the earliest one if none had
    landed yet).

    Each post's last score is copied to ``PARTS`` parts of its landings, so a
    thread that fills a tenth of all rows is spread over as many tasks; each part
    then keeps the three landings that matter, found by comparing times, without
    a sort.
    """
    last = outputs.groupBy("post_id").agg(F.max_by(F.struct("scored_at", "label"), F.struct("scored_at", "model", "label")).alias("last"))
    dealt = last.select("post_id", "last.*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    landings = normalize_posts(raw_posts).select("post_id", "subreddit", "title", "body", "created_at", "fetched_at")
    landings = landings.withColumn("part", F.pmod(F.xxhash64("fetched_at"), F.lit(PARTS)).cast("int"))
    text = first_chars(compose_text("title", "body"), CLASSIFIER_CHARS)
    order = F.struct("fetched_at", "title", "body")
    known = F.when(F.col("fetched_at") <= F.col("scored_at"), order)
    picked = landings.join(dealt, ["post_id", "part"], "left").groupBy("post_id").agg(
        F.max_by(F.struct("subreddit", "title", "body", "created_at"), order).alias("now"),
        F.coalesce(F.max_by(text, known), F.min_by(text, order)).alias("then"),
    )
    # One row per post carries its texts through the search, so the landings are read once.
    found = match_posts(picked.select("post_id", "now.*", "then"), catalog)
    members = found.groupBy("post_id").agg(F.first(text).alias("text_512"), F.first("then").alias("then"))
    rated = members.join(last, "post_id", "left")
    reason = (
        F.when(F.col("last").isNull(), "new")
        .when(~F.coalesce(F.lower("last.label").isin(*KNOWN_LABELS), F.lit(False)), "failed")
        .when(F.col("text_512") != F.col("then"), "edited")
    )
    rated = rated.select("post_id", reason.alias("reason"), F.col("last.scored_at").alias("last_scored_at"), "text_512")
    return rated.where("reason is not null")
