"""Backtest of score sources against forward returns.

Returns are computed on the whole hourly series first; only then are hours
kept by ``min_mentions`` and incomplete pairs masked per source.  Offsets
count rows, not clock hours, so a gap in candles is spanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtide.functions.columns import nan_to_null, safe_ratio_minus_one, utc_month

BASELINE_SOURCE = "finbert_baseline"
SCORECARD_COLUMNS = ["asset", "source", "correlation", "hit_rate", "sample_size"]


def series_window() -> Window:
    """Rows of one asset in hour order.

    The window runs after aggregation to hourly rows, so a partition holds at
    most one row per hour of history (8,760 a year) whatever the post volume.
    """
    return Window.partitionBy("asset").orderBy("hour")


def forward_return(df: DataFrame, horizon: int = 1, column: str = "forward_return") -> DataFrame:
    """``close`` of the row ``horizon`` rows later over this ``close``, minus 1.

    Null on the last ``horizon`` rows of an asset, for null or NaN closes and
    for a zero base.
    """
    nxt = F.lead(nan_to_null("close"), horizon).over(series_window())
    return df.withColumn(column, safe_ratio_minus_one(nxt, F.col("close")))


def _pair_measures(x: F.Column, y: F.Column, valid: F.Column) -> list[F.Column]:
    """Aggregates of the correlation, hit rate and size over the valid (x, y) pairs.

    ``corr`` raises on a constant column under ANSI, so the correlation is the
    sample covariance over the product of sample deviations with a guarded
    division; fewer than two pairs give nulls.
    """
    xv = F.when(valid, x)
    yv = F.when(valid, y)
    n = F.count_if(valid)
    sd = F.stddev_samp(xv) * F.stddev_samp(yv)
    corr = F.when(n >= 2, F.try_divide(F.covar_samp(xv, yv), F.when(sd != 0, sd)))
    hits = F.avg(F.when(valid & (x != 0), ((x > 0) == (y > 0)).cast("double")))
    return [
        corr.alias("correlation"),
        F.when(n >= 2, hits).alias("hit_rate"),
        n.cast("long").alias("sample_size"),
    ]


def predictiveness(
    returns: DataFrame,
    sources: dict[str, str],
    min_mentions: int = 1,
    restricted_sources: list[str] | None = None,
    allowed_assets: DataFrame | None = None,
    presence: tuple[str, str] | None = None,
) -> DataFrame:
    """Per (asset, source): Pearson correlation, directional hit rate and sample size.

    ``sources`` maps a source name to its score column in ``returns``.  The
    score columns are unpivoted and one grouping by (asset, source) computes
    every source in a single pass.  Hours below ``min_mentions`` and pairs with
    a null score or return are masked, not filtered, so a source with no valid
    pair still gets a row with ``sample_size`` 0.

    ``restricted_sources`` are reported only for some assets: those in
    ``allowed_assets`` (column ``asset``), or, with ``presence = (series, extra)``,
    assets having a row where boolean column ``extra`` is set, among assets
    having a row where ``series`` is set.  The second form suits a full outer
    join of the series with a per-hour source table: rows from one side only
    never form a valid pair, and the flags ride along in the same grouping.
    """
    names = list(sources)
    if presence is None:
        if restricted_sources and allowed_assets is not None:
            allowed = allowed_assets.select("asset").distinct().withColumn("_extra", F.lit(True))
            returns = returns.join(allowed, "asset", "left")
        else:
            returns = returns.withColumn("_extra", F.lit(True))
        returns = returns.withColumn("_series", F.lit(True))
    else:
        returns = returns.withColumnsRenamed({presence[0]: "_series", presence[1]: "_extra"})
    long = returns.select(
        "asset",
        "forward_return",
        "_series",
        "_extra",
        (F.coalesce(F.col("mentions"), F.lit(0)) >= min_mentions).alias("_kept"),
        *[nan_to_null(F.col(c).cast("double")).alias(s) for s, c in sources.items()],
    ).unpivot(["asset", "forward_return", "_series", "_extra", "_kept"], names, "source", "score")
    x, y = F.col("score"), nan_to_null("forward_return")
    valid = F.coalesce(F.col("_series"), F.lit(False)) & F.col("_kept") & x.isNotNull() & y.isNotNull()
    card = long.groupBy("asset", "source").agg(
        *_pair_measures(x, y, valid),
        F.max(F.coalesce(F.col("_series"), F.lit(False))).alias("_has_series"),
        F.max(F.coalesce(F.col("_extra"), F.lit(False))).alias("_has_extra"),
    )
    keep = F.col("_has_series")
    if restricted_sources:
        keep = keep & (~F.col("source").isin(*restricted_sources) | F.col("_has_extra"))
    return card.where(keep).drop("_has_series", "_has_extra")


def rank_sources(scorecard: DataFrame) -> DataFrame:
    """Rank each asset's sources by correlation, best first, nulls last, ties by source name."""
    w = Window.partitionBy("asset").orderBy(F.col("correlation").desc_nulls_last(), F.col("source"))
    return scorecard.withColumn("rank", F.row_number().over(w).cast("int")).select(*SCORECARD_COLUMNS, "rank")


def min_mentions_sweep(returns: DataFrame, thresholds: list[int] | None = None, column: str = "average_sentiment") -> DataFrame:
    """Baseline measures per asset for each ``min_mentions`` in ``thresholds`` (default 1..10).

    Returns are computed once; each hour is replicated once per threshold and a
    single grouping covers the whole sweep.
    """
    thresholds = thresholds or list(range(1, 11))
    df = returns.select(
        "asset",
        nan_to_null(F.col(column).cast("double")).alias("x"),
        nan_to_null("forward_return").alias("y"),
        F.coalesce(F.col("mentions"), F.lit(0)).alias("m"),
        F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("min_mentions"),
    )
    valid = (F.col("m") >= F.col("min_mentions")) & F.col("x").isNotNull() & F.col("y").isNotNull()
    return df.groupBy("asset", F.col("min_mentions").cast("int").alias("min_mentions")).agg(
        *_pair_measures(F.col("x"), F.col("y"), valid)
    )


def multi_horizon_predictiveness(combined: DataFrame, horizons: list[int] | None = None, min_mentions: int = 1) -> DataFrame:
    """Baseline measures per asset for every forward horizon (default 1..24 rows).

    All horizons are ``lead`` columns over one window, i.e. one sort per asset.
    """
    horizons = horizons or list(range(1, 25))
    w = series_window()
    close = nan_to_null("close")
    leads = [safe_ratio_minus_one(F.lead(close, h).over(w), F.col("close")).alias(f"r{h}") for h in horizons]
    wide = combined.select("asset", "hour", "mentions", nan_to_null(F.col("average_sentiment").cast("double")).alias("x"), *leads)
    pairs = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"r{h}").alias("y")) for h in horizons]))
    long = wide.select("asset", "mentions", "x", pairs.alias("p")).select("asset", "mentions", "x", "p.horizon", "p.y")
    valid = (F.coalesce(F.col("mentions"), F.lit(0)) >= min_mentions) & F.col("x").isNotNull() & F.col("y").isNotNull()
    return long.groupBy("asset", F.col("horizon").cast("int").alias("horizon")).agg(*_pair_measures(F.col("x"), F.col("y"), valid))


def walk_forward_predictiveness(returns: DataFrame, min_mentions: int = 1, column: str = "average_sentiment") -> DataFrame:
    """Baseline measures per asset on an expanding window ending with each UTC month.

    For each month with data the window is every hour before the month's end.
    A running window ordered by month (a range frame, so all hours of the
    month are peers) applies the same aggregates as :func:`predictiveness`
    incrementally; one row per (asset, month) is then kept.
    """
    base = returns.select(
        "asset",
        utc_month("hour").alias("month"),
        nan_to_null(F.col(column).cast("double")).alias("x"),
        nan_to_null("forward_return").alias("y"),
        F.coalesce(F.col("mentions"), F.lit(0)).alias("m"),
    )
    upto = Window.partitionBy("asset").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = (F.col("m") >= min_mentions) & F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.col("x"), F.col("y")
    xv, yv = F.when(valid, x), F.when(valid, y)
    n = F.count_if(valid).over(upto)
    sd = F.stddev_samp(xv).over(upto) * F.stddev_samp(yv).over(upto)
    cov = F.covar_samp(xv, yv).over(upto)
    hits = F.avg(F.when(valid & (x != 0), ((x > 0) == (y > 0)).cast("double"))).over(upto)
    running = base.select(
        "asset",
        "month",
        F.when(n >= 2, F.try_divide(cov, F.when(sd != 0, sd))).alias("correlation"),
        F.when(n >= 2, hits).alias("hit_rate"),
        n.cast("long").alias("sample_size"),
    )
    return running.groupBy("asset", "month").agg(
        F.first("correlation").alias("correlation"),
        F.first("hit_rate").alias("hit_rate"),
        F.first("sample_size").alias("sample_size"),
    )


def source_correlation(hours: DataFrame, keys: list[str]) -> DataFrame:
    """Per (asset, persona): how closely the persona's hourly mean follows the baseline hourly mean.

    ``hours`` has both kinds of means and ``judged_posts``.  Hours where both are
    present form the pairs; the measures are those of :func:`predictiveness` with
    the baseline in place of the return.
    """
    means = [f"{p}_avg_score" for p in keys]
    judged = hours.where("judged_posts > 0").select("asset", "hour", nan_to_null("average_sentiment").alias("y"), *means)
    long = judged.unpivot(["asset", "hour", "y"], [f"{p}_avg_score" for p in keys], "column", "x").withColumn(
        "persona", F.regexp_replace("column", "_avg_score$", "")
    )
    valid = F.col("x").isNotNull() & F.col("y").isNotNull()
    return long.groupBy("asset", "persona").agg(*_pair_measures(F.col("x"), F.col("y"), valid)).withColumnRenamed(
        "hit_rate", "sign_agreement"
    )


def forum_predictiveness(scored: DataFrame, returns: DataFrame, min_mentions: int = 1) -> DataFrame:
    """Baseline predictiveness per (asset, forum): each forum's own hourly mean against the asset's returns.

    Posts are rolled up per (asset, subreddit, hour) before the join, so the
    join carries one row per forum-hour; hours without that forum's posts
    have no pair.
    """
    per_forum = scored.groupBy("asset", "subreddit", "hour").agg(
        F.avg("sentiment_score").alias("x"), F.count("post_id").alias("m")
    )
    joined = per_forum.join(returns.select("asset", "hour", nan_to_null("forward_return").alias("y")), ["asset", "hour"])
    valid = (F.col("m") >= min_mentions) & F.col("x").isNotNull() & F.col("y").isNotNull()
    return joined.groupBy("asset", "subreddit").agg(*_pair_measures(F.col("x"), F.col("y"), valid))


def known_and_hindsight(returns: DataFrame, known: DataFrame) -> DataFrame:
    """Baseline measures per asset of scores known in time, beside those in hindsight.

    ``returns`` is the combined table with ``forward_return``; ``known`` has
    ``asset``, ``hour`` and ``score``, the mean of what became known in that hour.
    """
    joined = returns.join(known, ["asset", "hour"], "left")
    y = nan_to_null("forward_return")
    now, later = F.col("score"), nan_to_null("average_sentiment")
    in_time = now.isNotNull() & y.isNotNull()
    in_hindsight = (F.coalesce("mentions", F.lit(0)) >= 1) & later.isNotNull() & y.isNotNull()
    named = lambda prefix, measures: [m.alias(f"{prefix}_{n}") for m, n in zip(measures, SCORECARD_COLUMNS[2:], strict=True)]
    return joined.groupBy("asset").agg(
        *named("known", _pair_measures(now, y, in_time)), *named("hindsight", _pair_measures(later, y, in_hindsight))
    )


def forecast_test(rows: DataFrame, forecast: F.Column, is_test: F.Column) -> DataFrame:
    """Per asset: hours to learn from, hours to test on, and over the latter the measures of a forecast and of the baseline.

    ``rows`` has ``asset``, ``average_sentiment`` and ``forward_return``, which is
    null where an hour takes no part.
    """
    y = F.col("forward_return")
    used = y.isNotNull()
    measures = []
    for name, x in (("model", forecast), ("baseline", F.col("average_sentiment"))):
        pair = used & is_test & x.isNotNull()
        correlation, hit_rate, _ = _pair_measures(x, y, pair)
        # Equal values may differ from their mean by rounding, so that their deviation isn't exactly 0.
        differ = [F.min(F.when(pair, v)) != F.max(F.when(pair, v)) for v in (x, y)]
        measures += [F.when(differ[0] & differ[1], correlation).alias(f"{name}_correlation"), hit_rate.alias(f"{name}_hit_rate")]
    return rows.groupBy("asset").agg(F.count_if(used & ~is_test).alias("train_hours"), F.count_if(used & is_test).alias("test_hours"), *measures)
