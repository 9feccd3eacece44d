"""Statistics over the post stream: landing lag, most-discussed posts, approximate dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtide.functions.columns import utc_date
from moodtide.operators.ranks import lower_median

LATE_AFTER_SECONDS = 3 * 24 * 3600


def landing_latency(first_landed_members: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (asset, subreddit): posts, lower-median and max landing lag, posts landing late.

    Counts come from a partial aggregate.  The exact lower median uses a
    distributed rank (:func:`moodtide.operators.ranks.lower_median`), so the
    general forum, which holds most posts of every asset, is never sorted in
    one task.
    """
    lag = (F.unix_micros("fetched_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    df = first_landed_members.select("asset", "subreddit", "post_id", lag.alias("lag"))
    g = ["asset", "subreddit"]
    stats = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_posts"),
        F.max("lag").alias("max_lag_seconds"),
    )
    medians = lower_median(df, g, "lag", "post_id").withColumnRenamed("median", "median_lag_seconds")
    return stats.join(medians, g, "left").select("asset", "subreddit", "posts", "median_lag_seconds", "late_posts", "max_lag_seconds")


def top_discussed_posts(members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-commented posts per (asset, UTC day); ties to the smaller post id."""
    df = members.withColumn("day", utc_date("created_at"))
    w = Window.partitionBy("asset", "day").orderBy(F.col("num_comments").desc(), F.col("post_id"))
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("asset", "day", F.col("rank").cast("int"), "post_id", "title", "num_comments")
    )


def approx_daily_posts(members: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posts per (asset, UTC day) with a HyperLogLog++ sketch.

    ``rsd`` 0.01 keeps the error well within 5% at 95% confidence, small
    groups included (fewer register collisions); the sketch
    merges partially, so no group is ever materialised.
    """
    return members.groupBy("asset", utc_date("created_at").alias("day")).agg(
        F.approx_count_distinct("post_id", rsd).alias("approx_posts")
    )


def approx_confidence_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of confidence per (asset, sentiment)."""
    df = scored.where(F.col("sentiment").isNotNull() & F.col("confidence").isNotNull())
    q = F.percentile_approx("confidence", [0.1, 0.5, 0.9], accuracy)
    return df.groupBy("asset", "sentiment").agg(F.count(F.lit(1)).alias("scored_posts"), q.alias("q")).select(
        "asset",
        "sentiment",
        "scored_posts",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def late_post_restatement(scored: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Hourly measures that change once late-landing posts are counted.

    A post is on time when its first landing is at most ``lag_hours`` after
    creation.  Early and final measures come from one grouping with
    conditional aggregates, so no join of two roll-ups is needed.
    """
    on_time = (F.unix_micros("first_fetched_at") - F.unix_micros("created_at")) <= F.lit(lag_hours * 3_600_000_000)
    g = scored.withColumn("_on_time", on_time).groupBy("asset", "hour").agg(
        F.count_if("_on_time").alias("early_mentions"),
        F.count("post_id").alias("final_mentions"),
        F.avg(F.when(F.col("_on_time"), F.col("sentiment_score"))).alias("early_sentiment"),
        F.avg("sentiment_score").alias("final_sentiment"),
        F.avg(F.when(F.col("_on_time"), F.col("confidence"))).alias("early_confidence"),
        F.avg("confidence").alias("final_confidence"),
    )
    differs = (
        (F.col("early_mentions") != F.col("final_mentions"))
        | ~F.col("early_sentiment").eqNullSafe(F.col("final_sentiment"))
        | ~F.col("early_confidence").eqNullSafe(F.col("final_confidence"))
    )
    return g.where(differs).select(
        "asset",
        "hour",
        F.col("early_mentions").cast("long"),
        F.col("final_mentions").cast("long"),
        "early_sentiment",
        "final_sentiment",
        (F.col("final_mentions") - F.col("early_mentions")).cast("long").alias("late_posts"),
    )
