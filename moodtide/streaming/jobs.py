"""Structured Streaming jobs over landed tables.

Every job reads its landed tables as file streams, and a ``foreachBatch``
sink applies each micro-batch to the versioned state of
:class:`moodtide.streaming.incremental.HourlyState`.  The streaming
checkpoint records which files were consumed, so a stopped job resumes where
it left off, and a replayed batch rewrites its own state version instead of
applying twice.  No row is dropped for lateness: late rows simply touch
older hours, which are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators import signals
from moodtide.sources import klines
from moodtide.sources.paths import new_run_dir
from moodtide.sources.tables import SCHEMAS, read_table, stream_table
from moodtide.streaming.incremental import Batch, HourlyState

CANDLE_STREAM_COLUMNS = [
    "asset",
    "interval",
    "open_time",
    "close_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "hour",
    "payload_id",
    "fetched_at",
]
POST_STREAM_COLUMNS = ["post_id", "subreddit", "title", "body", "num_comments", "created_at", "first_fetched_at", "fetched_at", "landings"]


def landed_stream(spark: SparkSession, root: str, tables: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream over several landed tables: a ``_kind`` tag and one struct column per table."""
    parts = []
    for name in tables:
        s = stream_table(spark, root, name, max_files_per_trigger)
        cols = [F.lit(name).alias("_kind")]
        for other in tables:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in s.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _part(batch: DataFrame, name: str, tables: list[str]) -> DataFrame | None:
    if name not in tables:
        return None
    return batch.where(F.col("_kind") == name).select(f"{name}.*")


def run_incremental_stream(
    spark: SparkSession,
    source_root: str,
    state_dir: str,
    tables: list[str],
    derive: tuple[str, ...],
    max_files_per_trigger: int | None = None,
) -> HourlyState:
    """Process every landed file not yet consumed, then stop (``availableNow`` trigger).

    Calling it again with the same ``state_dir`` resumes from the checkpoint.
    Bad payloads of each batch are set aside under ``quarantine/``.
    """
    coins = read_table(spark, source_root, "coins")
    personas = read_table(spark, source_root, "personas") if "persona_replies" in tables else None
    state = HourlyState(spark, f"{state_dir}/state", coins, personas)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            payloads = _part(batch, "kline_payloads", tables)
            if payloads is not None:
                bad = klines.quarantined_payloads(payloads, coins)
                bad.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id:010d}")
            state.apply(
                Batch(
                    payloads=payloads,
                    raw_posts=_part(batch, "raw_posts", tables),
                    classifier_outputs=_part(batch, "classifier_outputs", tables),
                    persona_replies=_part(batch, "persona_replies", tables),
                ),
                batch_id,
                derive,
            )
        finally:
            batch.unpersist()

    stream = landed_stream(spark, source_root, tables, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def candle_stream_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Exchange payloads streamed into the de-duplicated candle history."""
    state = run_incremental_stream(spark, root, state_dir or new_run_dir(spark, "candle-stream"), ["kline_payloads"], ())
    return state.candles.read().select(*CANDLE_STREAM_COLUMNS)


def post_stream_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Landed posts streamed into the posts table (latest landing per post)."""
    state = run_incremental_stream(spark, root, state_dir or new_run_dir(spark, "post-stream"), ["raw_posts"], ())
    return state.posts.read().select(*POST_STREAM_COLUMNS)


def hourly_sentiment_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Hourly sentiment kept current from streamed posts and classifier outputs."""
    state = run_incremental_stream(
        spark, root, state_dir or new_run_dir(spark, "sentiment-stream"), ["raw_posts", "classifier_outputs"], ("hourly",)
    )
    return state.hourly.read()


def hourly_personas_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Hourly persona means kept current from streamed posts and persona replies."""
    state = run_incremental_stream(
        spark, root, state_dir or new_run_dir(spark, "personas-stream"), ["raw_posts", "persona_replies"], ("personas",)
    )
    return state.personas_hourly.read()


def coordinated_timing_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Coordinated-posting bins kept current as posts land."""
    state = run_incremental_stream(spark, root, state_dir or new_run_dir(spark, "timing-stream"), ["raw_posts"], ("clusters",))
    return state.clusters.read()


def mention_burst_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Burst flags over the combined table kept current from streamed payloads, posts and scores."""
    state = run_incremental_stream(
        spark,
        root,
        state_dir or new_run_dir(spark, "burst-stream"),
        ["kline_payloads", "raw_posts", "classifier_outputs"],
        ("hourly", "combined"),
    )
    return signals.volume_bursts(state.combined.read()).select("asset", "hour", "mentions", "mentions_zscore", "volume_burst")


def upsert_hourly_history(state: HourlyState, batch: Batch, version: int) -> DataFrame:
    """Merge one batch of landed rows into the stored hourly history, recomputing touched hours only."""
    state.apply(batch, version, ("hourly", "combined"))
    return state.combined.read()


def hourly_history_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """All landed payloads, posts and scores merged into a fresh hourly history as one batch."""
    state_dir = state_dir or new_run_dir(spark, "history-upsert")
    coins = read_table(spark, root, "coins")
    state = HourlyState(spark, f"{state_dir}/state", coins)
    batch = Batch(
        payloads=read_table(spark, root, "kline_payloads"),
        raw_posts=read_table(spark, root, "raw_posts"),
        classifier_outputs=read_table(spark, root, "classifier_outputs"),
    )
    combined = upsert_hourly_history(state, batch, 0)
    return combined.select("asset", "hour", "close", "average_sentiment", "mentions", "average_confidence")
