"""Hourly anomaly flags and coordinated-posting bins.

Both hourly flags use the same window (rows of one asset in hour order), so
computing them together costs one exchange and one sort.  Every flag is
coalesced to false: Spark orders NaN above every number, so NaN closes are
turned into nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import nan_to_null, safe_ratio_minus_one, sign
from moodtide.operators.backtest import series_window


def price_trend(k: int = 6) -> F.Column:
    """``close / close k rows earlier - 1``; null on the first k rows, null/NaN closes, zero base."""
    return safe_ratio_minus_one(F.col("close"), F.lag(nan_to_null("close"), k).over(series_window()))


def divergence_flag(trend: F.Column, sentiment: F.Column, min_sentiment: float = 0.15, min_price_move: float = 0.005) -> F.Column:
    """True when sentiment and trend point in opposite directions by at least the thresholds (inclusive)."""
    s = nan_to_null(sentiment)
    return F.coalesce(
        trend.isNotNull()
        & (sign(s) != sign(trend))
        & (F.abs(s) >= F.lit(min_sentiment))
        & (F.abs(trend) >= F.lit(min_price_move)),
        F.lit(False),
    )


def mentions_zscore(window: int = 24) -> F.Column:
    """z-score of ``mentions`` against the trailing frame of ``window`` rows including this one.

    Null while the frame holds fewer than ``window`` values or when its sample
    deviation is 0; since the row is in its own frame it never exceeds
    ``(window - 1) / sqrt(window)``.
    """
    frame = series_window().rowsBetween(-(window - 1), 0)
    m = F.col("mentions").cast("double")
    n = F.count(m).over(frame)
    mean = F.avg(m).over(frame)
    sd = F.stddev_samp(m).over(frame)
    return F.when(n == window, F.try_divide(m - mean, F.when(sd != 0, sd)))


def price_divergence(combined: DataFrame, trend_window: int = 6, min_sentiment: float = 0.15, min_price_move: float = 0.005) -> DataFrame:
    """Combined rows with ``price_trend`` and ``sentiment_price_divergence``."""
    df = combined.withColumn("price_trend", price_trend(trend_window))
    return df.withColumn(
        "sentiment_price_divergence",
        divergence_flag(F.col("price_trend"), F.col("average_sentiment"), min_sentiment, min_price_move),
    )


def volume_bursts(combined: DataFrame, window: int = 24, z_threshold: float = 2.0) -> DataFrame:
    """Combined rows with ``mentions_zscore`` and ``volume_burst`` (z >= threshold, false when null)."""
    df = combined.withColumn("mentions_zscore", mentions_zscore(window))
    return df.withColumn("volume_burst", F.coalesce(F.col("mentions_zscore") >= F.lit(z_threshold), F.lit(False)))


def hourly_signals(
    combined: DataFrame,
    trend_window: int = 6,
    min_sentiment: float = 0.15,
    min_price_move: float = 0.005,
    window: int = 24,
    z_threshold: float = 2.0,
) -> DataFrame:
    """Both hourly flags over one window partitioning."""
    return volume_bursts(price_divergence(combined, trend_window, min_sentiment, min_price_move), window, z_threshold)


FLAGGED_COLUMNS = ["asset", "hour", "close", "average_sentiment", "mentions", "sentiment_price_divergence", "volume_burst"]


def flagged_hours(signals: DataFrame) -> DataFrame:
    """Hours carrying either flag."""
    return signals.where(F.col("sentiment_price_divergence") | F.col("volume_burst")).select(*FLAGGED_COLUMNS)


def signal_counts(signals: DataFrame) -> DataFrame:
    """Per asset: hours, divergence hours and burst hours (zeros when nothing is flagged)."""
    return signals.groupBy("asset").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if("sentiment_price_divergence").alias("divergence_hours"),
        F.count_if("volume_burst").alias("burst_hours"),
    )


def signal_threshold_sweep(
    combined: DataFrame,
    z_thresholds: list[float] | None = None,
    min_sentiments: list[float] | None = None,
    window: int = 24,
    trend_window: int = 6,
    min_price_move: float = 0.005,
) -> DataFrame:
    """Flagged hours per (asset, kind, threshold) over a grid of burst and divergence thresholds.

    The z-score and trend are computed once; each hour is replicated over the
    grid and one grouping counts every cell.
    """
    z_thresholds = z_thresholds or [1.5, 2.0, 2.5, 3.0, 3.5, 4.0]
    min_sentiments = min_sentiments or [0.05, 0.10, 0.15, 0.20, 0.30]
    df = combined.select(
        "asset",
        "average_sentiment",
        mentions_zscore(window).alias("z"),
        price_trend(trend_window).alias("trend"),
    )
    grid = [F.struct(F.lit("burst").alias("kind"), F.lit(float(t)).alias("threshold")) for t in z_thresholds]
    grid += [F.struct(F.lit("divergence").alias("kind"), F.lit(float(t)).alias("threshold")) for t in min_sentiments]
    cells = df.select("*", F.explode(F.array(*grid)).alias("g")).select("asset", "average_sentiment", "z", "trend", "g.kind", "g.threshold")
    burst = F.coalesce(F.col("z") >= F.col("threshold"), F.lit(False))
    div = (
        F.col("trend").isNotNull()
        & (sign(nan_to_null("average_sentiment")) != sign(F.col("trend")))
        & (F.abs(nan_to_null("average_sentiment")) >= F.col("threshold"))
        & (F.abs(F.col("trend")) >= F.lit(min_price_move))
    )
    flag = F.when(F.col("kind") == "burst", burst).otherwise(F.coalesce(div, F.lit(False)))
    return cells.groupBy("asset", "kind", "threshold").agg(F.count_if(flag).alias("flagged_hours"))


def coordinated_timing(members: DataFrame, window_minutes: int = 10, min_posts: int = 3) -> DataFrame:
    """Fixed epoch-aligned bins of ``window_minutes`` in which an asset has at least ``min_posts`` posts.

    ``members`` holds (asset, post_id, created_at).  Bins are
    ``[k * w, (k + 1) * w)`` from 1970-01-01 UTC, so a burst straddling a
    boundary is split.  Count and id list run as partial aggregates before
    the shuffle; ids come sorted, each once.
    """
    w_us = int(window_minutes) * 60_000_000
    binned = members.select(
        "asset",
        "post_id",
        F.timestamp_micros(F.unix_micros("created_at") - F.pmod(F.unix_micros("created_at"), F.lit(w_us))).alias("bin_start"),
    ).dropDuplicates(["asset", "post_id"])
    return (
        binned.groupBy("asset", "bin_start")
        .agg(F.count(F.lit(1)).alias("post_count"), F.sort_array(F.collect_list("post_id")).alias("post_ids"))
        .where(F.col("post_count") >= min_posts)
    )


def returns_after_flags(signals_with_returns: DataFrame) -> DataFrame:
    """Mean and count of the next-hour return after hours with each flag, and after unflagged hours.

    ``signals_with_returns`` carries both flags and ``forward_return``; one
    grouping per asset with conditional aggregates covers every kind.
    """
    r = nan_to_null("forward_return")
    div, burst = F.col("sentiment_price_divergence"), F.col("volume_burst")
    kinds = {"divergence": div, "burst": burst, "none": ~div & ~burst}
    aggs = []
    for k, cond in kinds.items():
        aggs += [F.avg(F.when(cond, r)).alias(f"{k}_mean"), F.count(F.when(cond, r)).alias(f"{k}_n")]
    wide = signals_with_returns.groupBy("asset").agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_n").alias("hours"), F.col(f"{k}_mean").alias("mean_forward_return")) for k in kinds])
    )
    return wide.select("asset", rows.alias("r")).select("asset", "r.*")


def burst_cluster_overlap(bursts: DataFrame, clusters: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Per asset: burst hours, burst hours holding a coordinated-timing bin, and bins inside burst hours.

    Each bin is placed in its hour (floored in ``tz``, like the hourly table)
    and joined to the burst flags by (asset, hour); both sides are small
    (one row per hour and one per qualifying bin).
    """
    from moodtide.functions.columns import floor_to_hour

    per_hour = clusters.groupBy("asset", floor_to_hour("bin_start", tz).alias("hour")).agg(F.count(F.lit(1)).alias("bins"))
    joined = bursts.select("asset", "hour", "volume_burst").join(per_hour, ["asset", "hour"], "left")
    bins = F.coalesce(F.col("bins"), F.lit(0))
    return joined.groupBy("asset").agg(
        F.count_if("volume_burst").alias("burst_hours"),
        F.count_if(F.col("volume_burst") & (bins > 0)).alias("burst_hours_with_bins"),
        F.sum(bins).cast("long").alias("bins"),
        F.sum(F.when(F.col("volume_burst"), bins).otherwise(F.lit(0))).cast("long").alias("bins_in_burst_hours"),
    )
