"""Landed persona replies of a language model: validation, widening and failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import label_to_score
from moodtide.operators.ranks import ranked_within_groups
from moodtide.sources.catalog import MAX_BROADCAST_ROWS

PERSONA_LABELS = ["positive", "negative", "neutral"]


def persona_panel(personas: DataFrame, max_personas: int = 1000) -> list[tuple[str, str]]:
    """(persona_key, system_prompt) in panel order.

    The panel is a dimension table; its size is checked before it reaches the driver.
    """
    rows = personas.orderBy("position", "persona_key").select("persona_key", "system_prompt").limit(max_personas + 1).collect()
    if len(rows) > max_personas:
        raise ValueError(f"persona panel holds more than {max_personas} personas")
    return [(r["persona_key"], r["system_prompt"]) for r in rows]


def persona_keys(personas: DataFrame, max_personas: int = 1000) -> list[str]:
    """Persona keys in panel order; persona columns are generated from this list at plan time."""
    return [key for key, _ in persona_panel(personas, max_personas)]


def parse_reply(status: F.Column, reply: F.Column) -> F.Column:
    """Struct (sentiment, score, reasoning) of a reply, all null unless it is valid.

    Valid means status ``succeeded`` and a JSON object whose ``sentiment`` is
    exactly one of the three labels and whose ``reasoning`` is a JSON string.
    """
    v = F.try_parse_json(reply)
    sentiment = F.try_variant_get(v, "$.sentiment", "string")
    reasoning = F.try_variant_get(v, "$.reasoning", "string")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    reasoning_is_text = F.schema_of_variant(F.variant_get(v, "$.reasoning", "variant")) == F.lit("STRING")
    sentiment_is_text = F.schema_of_variant(F.variant_get(v, "$.sentiment", "variant")) == F.lit("STRING")
    valid = F.coalesce(
        (status == F.lit("succeeded"))
        & is_object
        & sentiment_is_text
        & sentiment.isin(*PERSONA_LABELS)
        & reasoning_is_text,
        F.lit(False),
    )
    return F.when(
        valid,
        F.struct(
            sentiment.alias("sentiment"),
            label_to_score(sentiment, lower=False).alias("score"),
            reasoning.alias("reasoning"),
        ),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply of latest ``replied_at`` per (post_id, persona_key), parsed."""
    agg = replies.groupBy("post_id", "persona_key").agg(
        F.max_by(F.struct("status", "reply", "replied_at"), F.struct("replied_at", "status", "reply")).alias("r"),
    )
    return agg.select(
        "post_id", "persona_key", F.col("r.replied_at").alias("replied_at"), parse_reply(F.col("r.status"), F.col("r.reply")).alias("parsed")
    ).select(
        "post_id",
        "persona_key",
        "replied_at",
        F.col("parsed.sentiment").alias("sentiment"),
        F.col("parsed.score").alias("score"),
        F.col("parsed.reasoning").alias("reasoning"),
    )


def divergence(scores: list[F.Column]) -> F.Column:
    """Highest minus lowest persona score; null when any score is null.

    ``greatest``/``least`` skip nulls, so the all-present guard is explicit; a
    single persona has divergence 0.
    """
    if not scores:
        return F.lit(None).cast("int")
    present = scores[0].isNotNull()
    for s in scores[1:]:
        present = present & s.isNotNull()
    spread = F.lit(0) if len(scores) == 1 else F.greatest(*scores) - F.least(*scores)
    return F.when(present, spread).cast("int")


def persona_reply_ingest(replies: DataFrame, keys: list[str]) -> DataFrame:
    """One row per post with ``{p}_sentiment``, ``{p}_score``, ``{p}_reasoning`` per persona.

    A single grouping by post picks, for each persona, the reply of latest
    ``replied_at`` (``max_by`` skips rows whose ordering is null, i.e. rows of
    other personas), then validates only those winners.  A persona with no
    row is null; ``persona_divergence`` is null when any persona is.
    """
    aggs = []
    for p in keys:
        order = F.when(F.col("persona_key") == F.lit(p), F.struct("replied_at", "status", "reply"))
        aggs.append(F.max_by(F.struct("status", "reply"), order).alias(f"r_{p}"))
    wide = replies.groupBy("post_id").agg(*aggs)
    cols = ["post_id"]
    parsed = wide.select("post_id", *[parse_reply(F.col(f"r_{p}.status"), F.col(f"r_{p}.reply")).alias(p) for p in keys])
    for p in keys:
        cols += [
            F.col(f"`{p}`.sentiment").alias(f"{p}_sentiment"),
            F.col(f"`{p}`.score").cast("int").alias(f"{p}_score"),
            F.col(f"`{p}`.reasoning").alias(f"{p}_reasoning"),
        ]
    out = parsed.select(*cols)
    return out.withColumn("persona_divergence", divergence([F.col(f"{p}_score") for p in keys]))


def reply_latencies(replies: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Per (persona, post): replies, retries and valid ones among them, and ``latency`` in microseconds.

    The latency runs from the post's first landing to its first valid reply;
    posts without either have none.  A retry is a reply whose previous one, by
    time, was not valid.  Exact repeats count once.
    """
    distinct = replies.dropDuplicates(["post_id", "persona_key", "replied_at"])
    valid = parse_reply(F.col("status"), F.col("reply")).isNotNull()
    pair = Window.partitionBy("post_id", "persona_key").orderBy("replied_at")
    tried = distinct.select("post_id", "persona_key", "replied_at", valid.alias("valid")).withColumn("retry", ~F.lag("valid").over(pair))
    per_pair = tried.groupBy("post_id", "persona_key").agg(
        F.min(F.when(F.col("valid"), F.col("replied_at"))).alias("answered_at"),
        F.count_if("retry").alias("retries"),
        F.count_if(F.col("retry") & F.col("valid")).alias("successful_retries"),
    )
    landed = raw_posts.groupBy(F.col("id").alias("post_id")).agg(F.min("fetched_at").alias("landed_at"))
    latency = F.unix_micros("answered_at") - F.unix_micros("landed_at")
    return per_pair.join(landed, "post_id", "left").select("persona_key", "post_id", latency.alias("latency"), "retries", "successful_retries")


def persona_reply_latency(latencies: DataFrame, personas: DataFrame) -> DataFrame:
    """Per persona: answered posts, median, 95th percentile and longest latency in seconds, and how often retries succeed.

    ``latencies`` is a written table of :func:`reply_latencies`.  Percentiles are
    exact: the smallest latency that the share of posts doesn't exceed.  Ranks
    come from ranges of ten minutes, so no persona is sorted in one task.
    """
    totals = latencies.groupBy("persona_key").agg(
        F.count("latency").alias("answered_posts"),
        F.max("latency").alias("max"),
        F.sum("retries").alias("retries"),
        F.sum("successful_retries").alias("successful_retries"),
    )
    answered = latencies.where("latency is not null").select("persona_key", "post_id", "latency")
    ranked = ranked_within_groups(answered, ["persona_key"], ["latency", "post_id"], F.floor(F.col("latency") / 600_000_000))
    at = lambda percent: F.max(F.when(F.col("_rank") == F.floor((F.col("_n") * percent + 99) / 100), F.col("latency")))
    shares = ranked.groupBy("persona_key").agg(at(50).alias("median"), at(95).alias("p95"))
    seconds = lambda c: (F.col(c) / 1_000_000).alias(f"{c}_seconds")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return personas.select("persona_key").join(totals, "persona_key", "left").join(shares, "persona_key", "left").select(
        "persona_key",
        count("answered_posts"),
        *map(seconds, ("median", "p95", "max")),
        count("retries"),
        count("successful_retries"),
        F.try_divide(F.col("successful_retries"), F.col("retries")).alias("retry_success_rate"),
    )


def reply_failure_report(replies: DataFrame, personas: DataFrame) -> DataFrame:
    """Per persona: replies, errored, invalid, retried and missing posts, null final scores."""
    distinct = replies.dropDuplicates(["post_id", "persona_key", "replied_at"])
    parsed = distinct.withColumn("parsed", parse_reply(F.col("status"), F.col("reply")))
    per_post = parsed.groupBy("persona_key", "post_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") != "succeeded").alias("errored"),
        F.count_if((F.col("status") == "succeeded") & F.col("parsed").isNull()).alias("invalid"),
        (F.min("replied_at") != F.max("replied_at")).alias("retried"),
        F.max_by(F.col("parsed.score"), F.struct("replied_at", "status", "reply")).alias("final_score"),
    )
    per_persona = per_post.groupBy("persona_key").agg(
        F.sum("rows").alias("replies"),
        F.sum("errored").alias("errored"),
        F.sum("invalid").alias("invalid"),
        F.count_if("retried").alias("retried_posts"),
        F.count(F.lit(1)).alias("posts_with_rows"),
        F.count_if(F.col("final_score").isNull()).alias("null_with_rows"),
    )
    # Number of distinct posts with any reply, as a scalar subquery.
    total_posts = replies.select(F.count_distinct("post_id")).scalar()
    panel = personas.select("persona_key", "position")
    if personas.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        panel = F.broadcast(panel)
    joined = panel.join(per_persona, "persona_key", "left")
    missing = total_posts - F.coalesce(F.col("posts_with_rows"), F.lit(0))
    return joined.select(
        "persona_key",
        F.coalesce(F.col("replies"), F.lit(0)).cast("long").alias("replies"),
        F.coalesce(F.col("errored"), F.lit(0)).cast("long").alias("errored"),
        F.coalesce(F.col("invalid"), F.lit(0)).cast("long").alias("invalid"),
        F.coalesce(F.col("retried_posts"), F.lit(0)).cast("long").alias("retried_posts"),
        missing.cast("long").alias("missing_posts"),
        (missing + F.coalesce(F.col("null_with_rows"), F.lit(0))).cast("long").alias("null_scores"),
    )
