"""A simple trading rule per score source, simulated hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import nan_to_null


def trading_rule(scores: DataFrame, min_sentiment: float = 0.15) -> DataFrame:
    """Profit, drawdown and trades per (asset, source) from rows of ``hour``, ``score`` and ``forward_return``.

    The position is 1 for a score of at least ``min_sentiment``, -1 for one of at
    most its negative, else 0, also without a score.  An hour earns position
    times return; a missing return or one of -1 (the price reads zero) earns
    nothing.  Stakes stay fixed: profits add up, without fees.  The drawdown is
    the largest fall of the running total, which starts at 0, below its highest
    value so far.  A window holds one row per hour of one asset and source.
    """
    score, earned = nan_to_null("score"), nan_to_null("forward_return")
    position = F.when(score >= min_sentiment, 1).when(score <= -min_sentiment, -1).otherwise(0)
    gain = F.when(earned != -1, earned).otherwise(0.0)
    series = Window.partitionBy("asset", "source").orderBy("hour")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = scores.select("asset", "source", "hour", position.alias("position"), F.coalesce(gain, F.lit(0.0)).alias("gain"))
    steps = steps.withColumns(
        {
            "total": F.sum(F.col("position") * F.col("gain")).over(so_far),
            "traded": F.col("position") != F.lag("position", 1, 0).over(series),
        }
    )
    fall = F.greatest(F.max("total").over(so_far), F.lit(0.0)) - F.col("total")
    return steps.withColumn("fall", fall).groupBy("asset", "source").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("position") != 0).alias("held_hours"),
        F.count_if("traded").alias("trades"),
        F.sum(F.col("position") * F.col("gain")).alias("total_profit"),
        F.max("fall").alias("max_drawdown"),
        F.sum("gain").alias("hold_profit"),
    )
