"""Hourly roll-ups of scored posts and their join onto hourly candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import utc_date

SENTIMENT_MEASURES = ["average_sentiment", "mentions", "average_confidence"]


def hourly_sentiment(scored: DataFrame, *counts: str) -> DataFrame:
    """Per (asset, hour): mean score, post count and mean confidence.

    ``counts`` names boolean columns whose true rows are counted as well.

    Means skip nulls and are unweighted, so posts without a score or a
    confidence count in ``mentions`` only.  ``scored`` carries ``asset``,
    ``post_id``, ``hour``, ``sentiment_score`` and ``confidence``.
    """
    return scored.groupBy("asset", "hour").agg(
        F.avg("sentiment_score").alias("average_sentiment"),
        F.count("post_id").alias("mentions"),
        F.avg("confidence").alias("average_confidence"),
        *[F.count_if(c).alias(c) for c in counts],
    )


def hourly_personas(persona_posts: DataFrame, keys: list[str]) -> DataFrame:
    """Per (asset, hour): mean score of each persona, mean divergence and post count."""
    aggs = [F.avg(f"{p}_score").alias(f"{p}_avg_score") for p in keys]
    return persona_posts.groupBy("asset", "hour").agg(
        *aggs,
        F.avg("persona_divergence").alias("persona_divergence_avg"),
        F.count("post_id").alias("mentions"),
    )


def merge_market_sentiment(candles: DataFrame, hourly: DataFrame, *counts: str) -> DataFrame:
    """Left-join hourly sentiment (and further ``counts``) onto candles; hours without posts get zeros.

    Candles define the time axis: post hours with no candle drop out and the
    row count equals the candle count.  A null mean (every post of the hour
    failed scoring) is filled with 0 as well.
    """
    joined = candles.join(hourly.select("asset", "hour", *SENTIMENT_MEASURES, *counts), ["asset", "hour"], "left")
    return joined.withColumns(
        {
            "average_sentiment": F.coalesce("average_sentiment", F.lit(0.0)),
            "mentions": F.coalesce("mentions", F.lit(0)).cast("long"),
            "average_confidence": F.coalesce("average_confidence", F.lit(0.0)),
            **{c: F.coalesce(c, F.lit(0)).cast("long") for c in counts},
        }
    )


def merge_returns_personas(returns: DataFrame, hourly_p: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join hourly persona means onto the combined table with returns; gaps stay null."""
    right = hourly_p.select("asset", "hour", *[f"{p}_avg_score" for p in keys], "persona_divergence_avg")
    return returns.join(right, ["asset", "hour"], "left")


def sentiment_rollup(combined: DataFrame) -> DataFrame:
    """Daily and whole-history summaries per asset (``day`` null on the whole-history row).

    One ``rollup`` over (asset, day) computes both levels in a single shuffle.
    """
    df = combined.withColumn("day", utc_date("hour"))
    total = F.sum("mentions")
    out = (
        df.rollup("asset", "day")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            total.alias("mentions"),
            F.try_divide(F.sum(F.col("average_sentiment") * F.col("mentions")), F.when(total != 0, total.cast("double"))).alias(
                "weighted_sentiment"
            ),
            F.min_by("close", "hour").alias("close_first"),
            F.max_by("close", "hour").alias("close_last"),
            F.grouping("asset").alias("_g_asset"),
        )
        .where(F.col("_g_asset") == 0)
        .drop("_g_asset")
    )
    return out.select("asset", "day", "hours", F.col("mentions").cast("long"), "weighted_sentiment", "close_first", "close_last")
