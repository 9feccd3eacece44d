"""The runs a data team schedules: the default hourly run, the persona run and history jobs.

A run writes its post-level table once, before it fans out into hourly
tables, snapshots and exports, so scores are never recomputed (or re-paid for
a live model) by a later output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtide.operators import backtest, history, signals
from moodtide.plans.pipeline import CANDLE_COLUMNS, SCORED_POST_COLUMNS, Landed, combined_table, persona_scorecard
from moodtide.plans.self_scoring import PostScorer
from moodtide.sources.paths import new_run_dir
from moodtide.sources.snapshots import SNAPSHOT_COLUMNS, export_csv, read_snapshot_files, snapshot_files, write_snapshot

COMBINED_COLUMNS = ["asset", "hour", *CANDLE_COLUMNS, "average_sentiment", "mentions", "average_confidence"]


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back (cuts lineage)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


@dataclass
class RunResult:
    scored_posts: DataFrame
    combined: DataFrame
    snapshots: DataFrame | None = None
    exports: DataFrame | None = None
    persona_posts: DataFrame | None = None
    persona_exports: DataFrame | None = None
    scorecard: DataFrame | None = None


def default_run(
    landed: Landed,
    out_dir: str,
    written_at: datetime | None = None,
    snapshot: bool = True,
    export: bool = True,
    scorer: PostScorer | None = None,
) -> RunResult:
    """Landed candles and posts in; post-level and combined tables, a snapshot and CSV exports out.

    The run options of ``landed`` (assets, forum override, posts per search,
    as-of window, newest candles) narrow the inputs; with no posts for an
    asset its candles keep zero measures.  With a ``scorer`` the run scores the
    posts that have no usable score, landed or from an earlier run, and counts
    them per hour in ``newly_scored``.
    """
    written_at = written_at or datetime.now(timezone.utc)
    columns = COMBINED_COLUMNS
    if scorer:
        landed, columns = replace(landed, added_scores=scorer.store.read(), _cache={}), [*COMBINED_COLUMNS, "newly_scored"]
    scored = materialize(landed.scored_posts(), f"{out_dir}/scored_posts", ["asset"])
    if scorer:
        scored = scorer.fill(scored, out_dir, written_at)
    full = combined_table(landed.hourly_candles(), scored).select(*columns, "ignore")
    full = materialize(full, f"{out_dir}/combined", ["asset"])
    result = RunResult(scored_posts=scored, combined=full.select(*columns))
    if snapshot:
        result.snapshots = write_snapshot(full, f"{out_dir}/history", written_at, landed.tz)
    if export:
        result.exports = export_csv(full, f"{out_dir}/export/combined", SNAPSHOT_COLUMNS, landed.tz)
    return result


def persona_run(landed: Landed, out_dir: str, horizon: int = 1, min_mentions: int = 1) -> RunResult:
    """The default run plus landed persona replies, ending in a ranked scorecard per asset."""
    result = default_run(landed, out_dir, snapshot=False, export=True)
    keys = landed.persona_keys()
    pp = materialize(landed.persona_posts(result.scored_posts), f"{out_dir}/persona_posts", ["asset"])
    result.persona_posts = pp
    result.persona_exports = export_csv(pp, f"{out_dir}/export/persona_posts", [c for c in pp.columns if c != "asset"], landed.tz)
    card = persona_scorecard(result.combined, pp, keys, horizon, min_mentions)
    result.scorecard = backtest.rank_sources(card)
    return result


def history_backtest(parsed_snapshots: DataFrame) -> DataFrame:
    """Baseline scorecard over the compacted history, with coverage, one row per asset with history."""
    hist = history.compact_history(parsed_snapshots)
    returns = backtest.forward_return(hist, 1)
    card = backtest.rank_sources(backtest.predictiveness(returns, {backtest.BASELINE_SOURCE: "average_sentiment"}, 1))
    cov = history.history_coverage(hist).select("asset", "total_hours", "hours_with_mentions")
    return card.join(cov, "asset")


def history_backtest_from_root(spark: SparkSession, history_root: str) -> DataFrame:
    """:func:`history_backtest` over every snapshot file below ``history_root``.

    Files of any layout are aligned by header name; a missing root gives an
    empty scorecard with the same columns.
    """
    return history_backtest(history.parse_snapshot_rows(read_snapshot_files(spark, history_root)))


def stored_history_report(spark: SparkSession, history_root: str) -> DataFrame:
    """Coverage, baseline measures and anomaly counts per asset, from the snapshot files below ``history_root`` alone.

    An asset has a row as soon as it has a file.  The compacted history is
    written once, since three reports read it.  A missing or empty root gives no
    rows.
    """
    rows = read_snapshot_files(spark, history_root)
    stored = history.parse_snapshot_rows(rows)
    hist = materialize(history.compact_history(stored), f"{new_run_dir(spark, 'stored-history')}/history")
    files = snapshot_files(spark, history_root).groupBy(history.key_asset(F.col("snapshot_key")).alias("asset")).agg(F.count(F.lit(1)).alias("files"))
    counts = stored.groupBy("asset").agg(F.count(F.lit(1)).alias("stored_rows"))
    coverage = history.history_coverage(hist).select("asset", "total_hours", "hours_with_mentions")
    card = backtest.predictiveness(backtest.forward_return(hist, 1), {backtest.BASELINE_SOURCE: "average_sentiment"}, 1).drop("source")
    flags = signals.signal_counts(_history_signals(hist)).drop("hours")
    report = files
    for part in (counts, coverage, card, flags):
        report = report.join(part, "asset", "left")
    measures = ("correlation", "hit_rate")
    columns = ("stored_rows", "total_hours", "hours_with_mentions", *measures, "sample_size", "divergence_hours", "burst_hours")
    return report.select("asset", "files", *[F.col(c) if c in measures else F.coalesce(c, F.lit(0)).alias(c) for c in columns])


def _history_signals(hist: DataFrame) -> DataFrame:
    """Both hourly flags of a compacted history, missing sentiment and mentions read as zero."""
    return signals.hourly_signals(
        hist.withColumns(
            {
                "average_sentiment": F.coalesce("average_sentiment", F.lit(0.0)),
                "mentions": F.coalesce("mentions", F.lit(0)).cast("long"),
            }
        )
    )


def history_signal_report(parsed_snapshots: DataFrame) -> DataFrame:
    """Both hourly flags over the compacted history; flagged hours with per-asset totals."""
    sig = _history_signals(history.compact_history(parsed_snapshots))
    per_asset = Window.partitionBy("asset")
    totals = sig.withColumns(
        {
            "divergence_hours": F.sum(F.col("sentiment_price_divergence").cast("long")).over(per_asset),
            "burst_hours": F.sum(F.col("volume_burst").cast("long")).over(per_asset),
        }
    )
    return totals.where(F.col("sentiment_price_divergence") | F.col("volume_burst")).select(
        *signals.FLAGGED_COLUMNS, "divergence_hours", "burst_hours"
    )


def live_signal_report(combined: DataFrame, members: DataFrame) -> DataFrame:
    """Flagged hours of a run and coordinated-timing bins of its posts, as one table."""
    hours = signals.flagged_hours(signals.hourly_signals(combined)).select(
        F.lit("hour").alias("kind"),
        "asset",
        "hour",
        "sentiment_price_divergence",
        "volume_burst",
        F.lit(None).cast("long").alias("post_count"),
        F.lit(None).cast("array<string>").alias("post_ids"),
    )
    bins = signals.coordinated_timing(members).select(
        F.lit("cluster").alias("kind"),
        "asset",
        F.col("bin_start").alias("hour"),
        F.lit(None).cast("boolean").alias("sentiment_price_divergence"),
        F.lit(None).cast("boolean").alias("volume_burst"),
        "post_count",
        "post_ids",
    )
    return hours.unionByName(bins)


def signal_report(combined: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`live_signal_report` rows with the asset's divergence and burst hour totals on each row."""
    sig = signals.hourly_signals(combined)
    totals = signals.signal_counts(sig).select("asset", "divergence_hours", "burst_hours")
    return live_signal_report(combined, members).join(totals, "asset", "left")


__all__ = [
    "COMBINED_COLUMNS",
    "SCORED_POST_COLUMNS",
    "RunResult",
    "default_run",
    "persona_run",
    "history_backtest",
    "history_backtest_from_root",
    "history_signal_report",
    "live_signal_report",
    "signal_report",
    "materialize",
]
