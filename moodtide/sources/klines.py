"""Exchange kline payloads: validation, decoding and the de-duplicated candle history.

A payload is the body of one request to the exchange's candle endpoint: a JSON
array of 12-element positional arrays ``[open_time_ms, "open", "high", "low",
"close", "volume", close_time_ms, "quote_asset_volume", number_of_trades,
"taker_buy_base_volume", "taker_buy_quote_volume", "ignore"]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import DEFAULT_TZ, floor_to_hour
from moodtide.sources.catalog import broadcast_if_small
from moodtide.sources.lasting import LastingTable
from moodtide.sources.tables import COINS, KLINE_PAYLOADS

# Positions of the fields inside one candle array (0-based), in array order.
KLINE_FIELDS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
]
PRICE_FIELDS = ["open", "high", "low", "close", "volume", "quote_asset_volume", "taker_buy_base_volume", "taker_buy_quote_volume"]

CANDLE_VALUE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

_ARRAY_OF_ROWS = "array<array<string>>"


def _parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``rows`` (the parsed body, null unless every element has 12 fields and whole numbers as times).

    The body is parsed in a projection of its own; the optimizer does not
    merge it into the projection below, which refers to it several times, so
    a large body is parsed once.
    """
    parsed = payloads.withColumn("_json", F.from_json(F.col("body"), _ARRAY_OF_ROWS))
    is_time = lambda x: x.try_cast("long").isNotNull()
    well_formed = F.forall("_json", lambda r: F.coalesce((F.size(r) == 12) & is_time(r[0]) & is_time(r[6]), F.lit(False)))
    return parsed.withColumn(
        "rows",
        F.when((F.col("status_code") == 200) & F.col("_json").isNotNull() & well_formed, F.col("_json")),
    ).drop("_json")


def _with_asset(payloads: DataFrame, coins: DataFrame) -> DataFrame:
    pairs = broadcast_if_small(coins.select(F.col("trading_pair").alias("symbol"), "asset").dropDuplicates(["symbol"]))
    return payloads.join(pairs, "symbol", "left")


def payload_validation(payloads: DataFrame, coins: DataFrame) -> DataFrame:
    """One verdict per landed payload: the first failing check, or ``ok``.

    Checks in order: ``http_error`` (status not 200), ``no_body``,
    ``unparsable`` (not a JSON array of 12-element arrays, truncated text
    included), ``empty`` (``[]``), ``unknown_symbol`` (no catalog pair).
    ``candles`` counts the array for ``ok`` and ``unknown_symbol``;
    ``open_candle`` marks an ``ok`` payload whose last candle closes after
    the fetch, i.e. one still being revised.
    """
    p = _with_asset(_parsed(payloads), coins)
    verdict = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("rows").isNull(), F.lit("unparsable"))
        .when(F.size("rows") == 0, F.lit("empty"))
        .when(F.col("asset").isNull(), F.lit("unknown_symbol"))
        .otherwise(F.lit("ok"))
    )
    last_close_ms = F.element_at(F.element_at("rows", -1), 7).try_cast("long")
    return p.withColumn("verdict", verdict).select(
        "payload_id",
        "symbol",
        "interval",
        "fetched_at",
        "verdict",
        F.when(F.col("verdict").isin("ok", "unknown_symbol"), F.size("rows")).otherwise(F.lit(0)).cast("int").alias("candles"),
        F.coalesce(
            (F.col("verdict") == "ok") & (F.timestamp_millis(last_close_ms) > F.col("fetched_at")),
            F.lit(False),
        ).alias("open_candle"),
    )


def decode_klines(payloads: DataFrame, coins: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed candle rows, one per array element of every well-formed 200 payload.

    Repeated candles across payloads are all kept; ``asset`` is null when the
    symbol matches no catalog pair.  ``hour`` is ``close_time`` floored to the
    hour in ``tz``, kept as an instant.
    """
    p = _with_asset(_parsed(payloads), coins)
    # explode_outer keeps the optimizer from inferring a filter on ``rows`` that
    # it would push below the parse (and so parse every body again).
    exploded = p.select(
        "payload_id", "asset", "interval", "fetched_at", F.explode_outer("rows").alias("k")
    ).where(F.col("k").isNotNull())
    k = F.col("k")
    typed = exploded.select(
        "payload_id",
        "asset",
        "interval",
        "fetched_at",
        F.timestamp_millis(F.try_element_at(k, F.lit(1)).try_cast("long")).alias("open_time"),
        *[
            F.try_element_at(k, F.lit(KLINE_FIELDS.index(name) + 1)).try_cast("double").alias(name)
            for name in ["open", "high", "low", "close", "volume"]
        ],
        F.timestamp_millis(F.try_element_at(k, F.lit(7)).try_cast("long")).alias("close_time"),
        F.try_element_at(k, F.lit(8)).try_cast("double").alias("quote_asset_volume"),
        F.try_element_at(k, F.lit(9)).try_cast("long").alias("number_of_trades"),
        F.try_element_at(k, F.lit(10)).try_cast("double").alias("taker_buy_base_volume"),
        F.try_element_at(k, F.lit(11)).try_cast("double").alias("taker_buy_quote_volume"),
        F.try_element_at(k, F.lit(12)).alias("ignore"),
    )
    return typed.withColumn("hour", floor_to_hour("close_time", tz))


def quarantined_payloads(payloads: DataFrame, coins: DataFrame) -> DataFrame:
    """Payloads that yield no candles for the history, with the reason."""
    return payload_validation(payloads, coins).where(F.col("verdict") != "ok")


def candle_history(decoded: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """De-duplicated candles: per (asset, interval, open_time) the latest fetch wins.

    Ties on ``fetched_at`` go to the larger ``payload_id``, so the result does
    not depend on payload order and re-running over a superset is idempotent.
    ``hour`` is ``open_time`` floored to the hour in ``tz``.
    """
    winner = F.max_by(
        F.struct(
            "close_time",
            *CANDLE_VALUE_COLUMNS,
            "ignore",
            "payload_id",
            "fetched_at",
        ),
        F.struct("fetched_at", "payload_id"),
    )
    hist = (
        decoded.where(F.col("asset").isNotNull() & F.col("open_time").isNotNull())
        .groupBy("asset", "interval", "open_time")
        .agg(winner.alias("w"))
        .select("asset", "interval", "open_time", "w.*")
    )
    return hist.withColumn("hour", floor_to_hour("open_time", tz))


CANDLE_HISTORY_COLUMNS = [
    "asset",
    "interval",
    "open_time",
    "close_time",
    *CANDLE_VALUE_COLUMNS,
    "ignore",
    "hour",
    "payload_id",
    "fetched_at",
]


def candle_ingest(payloads: DataFrame, coins: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The candle history from landed payloads (bad payloads give no candles)."""
    return candle_history(decode_klines(payloads, coins, tz), tz).select(*CANDLE_HISTORY_COLUMNS)


def newest_candles(candles: DataFrame) -> DataFrame:
    """One row per (asset, interval, open_time), latest fetch winning."""
    cols = CANDLE_HISTORY_COLUMNS
    winner = F.max_by(F.struct(*[c for c in cols if c not in ("asset", "interval", "open_time")]), F.struct("fetched_at", "payload_id"))
    merged = candles.groupBy("asset", "interval", "open_time").agg(winner.alias("w"))
    return merged.select("asset", "interval", "open_time", "w.*").select(*cols)


def merge_candles(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new candle rows into a history by (asset, interval, open_time), latest fetch winning."""
    cols = CANDLE_HISTORY_COLUMNS
    return newest_candles(history.select(*cols).unionByName(updates.select(*cols)))


def candle_table(spark: SparkSession, path: str) -> LastingTable:
    """A lasting candle history, partitioned by asset; batches have the rows of :func:`candle_ingest`."""
    schema = candle_ingest(spark.createDataFrame([], KLINE_PAYLOADS), spark.createDataFrame([], COINS)).schema
    return LastingTable(spark, path, schema, newest_candles, ["asset"])


def latest_candles(history: DataFrame, interval: str = "1h", row_limit: int = 100) -> DataFrame:
    """The ``row_limit`` newest candles of each asset at ``interval``, rank 1 being the newest."""
    from pyspark.sql.window import Window

    w = Window.partitionBy("asset").orderBy(F.col("open_time").desc())
    return (
        history.where(F.col("interval") == interval)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= row_limit)
        .select("asset", "open_time", "close", "volume", "fetched_at", F.col("rank").cast("int"))
    )


def candle_revisions(decoded: DataFrame) -> DataFrame:
    """Candles whose close or volume changed between fetches, with first and last values seen."""
    k = ["asset", "interval", "open_time"]
    order = F.struct("fetched_at", "payload_id")
    return (
        decoded.where(F.col("asset").isNotNull())
        .groupBy(*k)
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min(F.struct("close", "volume")).alias("lo"),
            F.max(F.struct("close", "volume")).alias("hi"),
            F.min_by(F.struct("close", "fetched_at"), order).alias("first"),
            F.max_by(F.struct("close", "fetched_at"), order).alias("last"),
        )
        # Two or more distinct (close, volume) values exactly when min and max differ.
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select(
            *k,
            "fetches",
            F.col("first.close").alias("first_close"),
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("last.close").alias("last_close"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            (F.col("last.close") - F.col("first.close")).alias("close_change"),
        )
    )


def candle_gap_report(history: DataFrame, interval: str = "1h") -> DataFrame:
    """Runs of missing hours between consecutive present candles of each asset."""
    from pyspark.sql.window import Window

    w = Window.partitionBy("asset").orderBy("open_time")
    hour_us = 3_600_000_000
    nxt = history.where(F.col("interval") == interval).select(
        "asset", "open_time", F.lead("open_time").over(w).alias("next_open")
    )
    gap_us = F.unix_micros("next_open") - F.unix_micros("open_time")
    return nxt.where(gap_us > hour_us).select(
        "asset",
        F.timestamp_micros(F.unix_micros("open_time") + hour_us).alias("gap_start"),
        F.timestamp_micros(F.unix_micros("next_open") - hour_us).alias("gap_end"),
        (F.floor(gap_us / hour_us) - 1).cast("long").alias("missing_hours"),
    )
