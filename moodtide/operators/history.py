"""The stored hourly snapshot history: parsing, compaction, coverage and revisions.

A snapshot is one stored file ``sentiment/{asset}/dt={upload date}/
{asset}_{yyyyMMddTHHmmssZ}.csv`` holding an asset's combined hourly table.
Consecutive snapshots overlap, and the newest hour of a snapshot may hold an
unfinished candle that a later snapshot revises, so the newest snapshot wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import nan_to_null

KEY_PATTERN = r"^sentiment/([^/]+)/dt=[^/]*/[^/]*_(\d{8}T\d{6}Z)\.csv$"

SNAPSHOT_DOUBLES = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "average_sentiment",
    "average_confidence",
]


def key_asset(key: F.Column) -> F.Column:
    """The path segment after ``sentiment/`` of a snapshot key."""
    return F.regexp_extract(key, r"^sentiment/([^/]+)/", 1)


def key_written_at(key: F.Column) -> F.Column:
    """The key's ``yyyyMMddTHHmmssZ`` stamp as a UTC instant (session-zone independent)."""
    stamp = F.regexp_extract(key, r"_(\d{8}T\d{6}Z)\.csv$", 1)
    return F.to_timestamp(F.when(stamp != "", stamp), "yyyyMMdd'T'HHmmssX")


def parse_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Typed snapshot rows: asset and write time from the key, instants from offset text.

    NaN becomes null and ``mentions`` (stored like ``1.0``) becomes a long.
    Missing columns of older layouts stay null.
    """
    present = set(rows.columns)

    def col(name: str, dtype: str) -> F.Column:
        return F.col(name).try_cast(dtype) if name in present else F.lit(None).cast(dtype)

    key = F.col("snapshot_key")
    return rows.select(
        "snapshot_key",
        key_asset(key).alias("asset"),
        key_written_at(key).alias("written_at"),
        col("hour", "string").try_cast("timestamp").alias("hour"),
        col("open_time", "string").try_cast("timestamp").alias("open_time"),
        col("close_time", "string").try_cast("timestamp").alias("close_time"),
        *[nan_to_null(col(c, "double")).alias(c) for c in SNAPSHOT_DOUBLES],
        col("number_of_trades", "long").alias("number_of_trades"),
        col("ignore", "string").alias("ignore"),
        nan_to_null(col("mentions", "double")).cast("long").alias("mentions"),
    )


READ_COLUMNS = ["snapshot_key", "asset", "written_at", "hour", "close", "average_sentiment", "mentions", "average_confidence"]


def read_snapshots(rows: DataFrame) -> DataFrame:
    """All stored snapshot rows, typed, with the columns every layout shares."""
    return parse_snapshot_rows(rows).select(*READ_COLUMNS)


COMPACT_COLUMNS = [
    "asset",
    "hour",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "number_of_trades",
    "average_sentiment",
    "mentions",
    "average_confidence",
    "snapshot_key",
]


def compact_history(parsed: DataFrame) -> DataFrame:
    """One row per (asset, hour): the whole row of the newest snapshot holding it.

    Newest is the latest write time, ties to the larger key.  Values the
    winning snapshot lacks stay null and are never filled from older ones.
    Compacting twice, or in any file order, gives the same rows.
    """
    value_cols = [c for c in parsed.columns if c not in ("asset", "hour", "written_at")]
    winner = F.max_by(F.struct(*value_cols), F.struct("written_at", "snapshot_key"))
    out = (
        parsed.where(F.col("hour").isNotNull())
        .groupBy("asset", "hour")
        .agg(winner.alias("w"))
        .select("asset", "hour", "w.*")
    )
    return out


def history_coverage(history: DataFrame) -> DataFrame:
    """Per asset: hours in the history, hours with posts, first and last hour."""
    return history.groupBy("asset").agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.count_if(F.coalesce(F.col("mentions") > 0, F.lit(False))).alias("hours_with_mentions"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def snapshot_revisions(parsed: DataFrame) -> DataFrame:
    """Hours whose close, sentiment or mentions differ between snapshots (null equals null).

    Differences are detected as min != max per field, with a null count
    mixing nulls and values, so no distinct aggregate or self-join is needed.
    """
    fields = ["close", "average_sentiment", "mentions"]
    aggs = [F.count(F.lit(1)).alias("snapshots")]
    for f in fields:
        aggs += [F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}"), F.count(f).alias(f"n_{f}")]
    order = F.struct("written_at", "snapshot_key")
    aggs += [
        F.min_by(F.struct("snapshot_key", *fields), order).alias("first"),
        F.max_by(F.struct("snapshot_key", *fields), order).alias("last"),
    ]
    g = parsed.groupBy("asset", "hour").agg(*aggs)
    differs = F.lit(False)
    for f in fields:
        mixed = (F.col(f"n_{f}") > 0) & (F.col(f"n_{f}") < F.col("snapshots"))
        differs = differs | mixed | (F.col(f"lo_{f}") != F.col(f"hi_{f}"))
    return g.where((F.col("snapshots") >= 2) & differs).select(
        "asset",
        "hour",
        "snapshots",
        F.col("first.snapshot_key").alias("first_key"),
        F.col("last.snapshot_key").alias("last_key"),
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        F.col("first.average_sentiment").alias("first_sentiment"),
        F.col("last.average_sentiment").alias("last_sentiment"),
        F.col("first.mentions").alias("first_mentions"),
        F.col("last.mentions").alias("last_mentions"),
    )


def reconcile_history(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Hours on which a stored history and a rebuilt one disagree: ``missing``, ``extra`` or ``changed``.

    Both have ``asset``, ``hour``, ``close``, ``average_sentiment`` and
    ``mentions``; missing sentiment and mentions count as 0, NaN as missing.
    Closes and sentiments may differ by ``tolerance`` times the larger one, since
    stored files are rounded; a value differs from a missing one.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "asset",
            "hour",
            F.lit(True).alias(f"_{name}"),
            nan_to_null("close").alias(f"{name}_close"),
            F.coalesce(nan_to_null("average_sentiment"), F.lit(0.0)).alias(f"{name}_sentiment"),
            F.coalesce("mentions", F.lit(0)).cast("long").alias(f"{name}_mentions"),
        )

    def apart(a: str, b: str) -> F.Column:
        x, y = F.col(a), F.col(b)
        return F.coalesce(F.abs(x - y) > tolerance * F.greatest(F.abs(x), F.abs(y)), x.isNull() != y.isNull())

    changed = (
        apart("stored_close", "rebuilt_close")
        | apart("stored_sentiment", "rebuilt_sentiment")
        | (F.col("stored_mentions") != F.col("rebuilt_mentions"))
    )
    status = F.when(F.col("_stored").isNull(), "missing").when(F.col("_rebuilt").isNull(), "extra").when(changed, "changed")
    both = side(stored, "stored").join(side(rebuilt, "rebuilt"), ["asset", "hour"], "full").withColumn("status", status)
    values = [f"{name}_{c}" for c in ("close", "sentiment", "mentions") for name in ("stored", "rebuilt")]
    return both.where("status is not null").select("asset", "hour", "status", *values)
