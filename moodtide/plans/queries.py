"""The catalog of named jobs, each a function of (spark, root) returning a DataFrame.

``root`` is the folder holding the landed tables (one ``{name}.parquet``
dataset each).  Jobs that write (runs, snapshots, exports, streams) write
below the session's ``spark.checkpoint.dir`` in a fresh folder per call.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.functions import columns as C
from moodtide.operators import backtest, forecast, history, hourly, personas, post_stats, purge, scoring, search, signals, trading, words, worklist
from moodtide.plans import runs
from moodtide.plans.pipeline import MEMBER_COLUMNS, Landed, combined_table
from moodtide.plans.self_scoring import PanelScorer, PostScorer, reply_table, score_table
from moodtide.sources import classifier, klines, posts, replies
from moodtide.sources.catalog import asset_catalog as _asset_catalog
from moodtide.sources.paths import new_run_dir
from moodtide.sources.snapshots import SNAPSHOT_COLUMNS, export_csv as _export_csv, restore_snapshots, write_snapshot as _write_snapshot
from moodtide.sources.tables import read_table_or_empty

DEFAULT_AS_OF = datetime(2024, 12, 31, tzinfo=timezone.utc)


def _landed(spark: SparkSession, root: str) -> Landed:
    return Landed(spark, root)


def _combined(l: Landed) -> DataFrame:
    """The combined hourly table (lazy): 1h candles with hourly sentiment of each asset's posts."""
    return combined_table(l.hourly_candles(), l.scored_posts())


# --- sources --------------------------------------------------------------------------------


def asset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's trading pair and its ordered (subreddit, term) searches."""
    return _asset_catalog(_landed(spark, root).table("coins"))


def decode_klines(spark: SparkSession, root: str) -> DataFrame:
    """Typed candle rows, one per array element of every well-formed payload."""
    l = _landed(spark, root)
    return klines.decode_klines(l.table("kline_payloads"), l.table("coins"), l.tz)


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per landed payload: usable or the first reason it is not."""
    l = _landed(spark, root)
    return klines.payload_validation(l.table("kline_payloads"), l.table("coins"))


CANDLE_INGEST_COLUMNS = [c for c in klines.CANDLE_HISTORY_COLUMNS if c != "ignore"]


def candle_ingest(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated candle history, latest fetch winning; bad payloads quarantined.

    Writes the quarantine and merges the candles into the lasting history of a
    fresh run folder, partitioned by asset; returns the history.
    """
    l = _landed(spark, root)
    out = new_run_dir(spark, "candle-ingest")
    payloads = l.table("kline_payloads")
    klines.quarantined_payloads(payloads, l.table("coins")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    table = klines.candle_table(spark, f"{out}/candles")
    table.apply("landed", klines.candle_ingest(payloads, l.table("coins"), l.tz))
    return table.read().select(*CANDLE_INGEST_COLUMNS)


def latest_candles(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest 1h candles of each asset."""
    return klines.latest_candles(_landed(spark, root).candle_history(), "1h", 100)


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Candles whose values changed between fetches."""
    l = _landed(spark, root)
    return klines.candle_revisions(klines.decode_klines(l.table("kline_payloads"), l.table("coins"), l.tz))


def candle_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours in each asset's 1h candle history."""
    return klines.candle_gap_report(_landed(spark, root).candle_history(), "1h")


def normalize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed post row in the post schema."""
    return posts.normalize_posts(_landed(spark, root).table("raw_posts"))


def post_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Posts table holding the latest landing of each post, with landing statistics.

    Rows without id, creation time or landing time go to a quarantine; the
    rest is merged into the lasting posts table of a fresh run folder.
    """
    l = _landed(spark, root)
    out = new_run_dir(spark, "post-ingest")
    valid, rejected = posts.split_valid_posts(l.table("raw_posts"))
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    table = posts.PostTable(spark, f"{out}/posts")
    table.apply("landed", valid)
    return table.read()


def label_score(spark: SparkSession, root: str) -> DataFrame:
    """Every classifier output row with its label's score."""
    return classifier.label_score(_landed(spark, root).table("classifier_outputs"))


def classifier_output_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One current baseline score per post; failures reported by model in the run folder."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "classifier-ingest")
    outputs = l.table("classifier_outputs")
    classifier.classifier_failure_report(outputs).write.mode("errorifexists").parquet(f"{out}/failures")
    return classifier.classifier_output_ingest(outputs)


def classifier_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Output rows per (model, raw label) with the mapped score."""
    return classifier.classifier_label_audit(_landed(spark, root).table("classifier_outputs"))


def persona_reply_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed persona replies widened to one row per post; failure counts written to the run folder."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "persona-ingest")
    replies.reply_failure_report(l.table("persona_replies"), l.table("personas")).write.mode("errorifexists").parquet(
        f"{out}/failures"
    )
    return l.persona_wide()


def reply_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per persona: failed, invalid, retried and missing replies."""
    l = _landed(spark, root)
    return replies.reply_failure_report(l.table("persona_replies"), l.table("personas"))


def persona_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per post, the spread of persona scores."""
    l = _landed(spark, root)
    return personas.persona_divergence(l.persona_wide(), l.persona_keys())


def persona_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each pair of personas on the same posts."""
    l = _landed(spark, root)
    return personas.persona_agreement(l.persona_wide(), l.persona_keys())


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All stored snapshot rows, typed and aligned by name."""
    return history.read_snapshots(_landed(spark, root).table("sentiment_snapshots"))


def _parsed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return history.parse_snapshot_rows(read_table_or_empty(spark, root, "sentiment_snapshots"))


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """One history row per asset and hour, the newest snapshot winning."""
    return history.compact_history(_parsed_snapshots(spark, root)).select(*history.COMPACT_COLUMNS)


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose values differ between snapshots."""
    return history.snapshot_revisions(_parsed_snapshots(spark, root))


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the compacted history per asset, and hours with posts."""
    return history.history_coverage(history.compact_history(_parsed_snapshots(spark, root)))


def history_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Baseline scorecard over the stored history, with coverage."""
    return runs.history_backtest(_parsed_snapshots(spark, root))


def stored_history_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The landed snapshots restored as files, then reported on per asset from the files alone."""
    history_root = f"{new_run_dir(spark, 'snapshot-files')}/history"
    restore_snapshots(read_table_or_empty(spark, root, "sentiment_snapshots"), history_root)
    return runs.stored_history_report(spark, history_root)


def history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hours on which the stored history and a fresh rebuild from landed data disagree."""
    stored = history.compact_history(_parsed_snapshots(spark, root))
    return history.reconcile_history(stored, _combined(_landed(spark, root)))


def history_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly flags over the stored history."""
    return runs.history_signal_report(_parsed_snapshots(spark, root))


# --- posts ------------------------------------------------------------------------------------


def compose_text(spark: SparkSession, root: str) -> DataFrame:
    """The scored text of each post and its classifier and persona prefixes."""
    p = _landed(spark, root).latest_posts(["post_id", "title", "body"])
    t = C.compose_text("title", "body")
    return p.select("post_id", t.alias("text"), C.first_chars(t, 512).alias("text_512"), C.first_chars(t, 2000).alias("text_2000"))


def hour_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each post's creation time floored to the New York hour, with its 12-hour label."""
    l = _landed(spark, root)
    p = l.latest_posts(["post_id", "created_at"])
    h = C.floor_to_hour("created_at", l.tz)
    return p.select("post_id", "created_at", h.alias("hour"), C.hour_label(h, l.tz).alias("hour_label"))


def search_posts(spark: SparkSession, root: str) -> DataFrame:
    """Newest 100 matching posts per (asset, subreddit, term) in the month before the as-of time."""
    l = _landed(spark, root)
    return search.search_posts(l.latest_posts(MEMBER_COLUMNS), l.catalog(), DEFAULT_AS_OF, 100, 30)


def union_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post of each asset once, under its first search."""
    l = _landed(spark, root)
    return search.union_dedup_posts(l.latest_posts([*MEMBER_COLUMNS, "num_comments"]), l.catalog())


def cross_asset_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts counting toward more than one asset."""
    l = _landed(spark, root)
    return search.cross_asset_posts(l.latest_posts(MEMBER_COLUMNS), l.catalog())


def term_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per (asset, term, UTC day)."""
    l = _landed(spark, root)
    return search.term_mention_counts(l.latest_posts(MEMBER_COLUMNS), l.catalog())


def scored_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post-level table of a run, written once to the run folder and read back."""
    l = _landed(spark, root)
    return runs.materialize(l.scored_posts(), f"{new_run_dir(spark, 'scored-posts')}/scored_posts", ["asset"])


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every post scored by the stand-in keyword classifier through the batch-inference path."""
    p = _landed(spark, root).latest_posts(["post_id", "title", "body"])
    scored = scoring.score_sentiment(p.select("post_id", "title", "body"))
    return scored.select("post_id", "text", "sentiment", "sentiment_score", "confidence")


def scoring_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Posts that need a classifier call: never scored, last call failed, or text edited since."""
    l = _landed(spark, root)
    return worklist.scoring_worklist(l.table("raw_posts"), l.table("classifier_outputs"), l.catalog())


def persona_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per persona, how long replies take after a post's landing and how often retries succeed."""
    l = _landed(spark, root)
    found = runs.materialize(replies.reply_latencies(l.table("persona_replies"), l.table("raw_posts")), f"{new_run_dir(spark, 'reply-latency')}/pairs")
    return replies.persona_reply_latency(found, l.table("personas"))


def score_personas(spark: SparkSession, root: str) -> DataFrame:
    """Every post judged by the ten-persona panel (stand-in client, five calls in flight per task)."""
    l = _landed(spark, root)
    panel = replies.persona_panel(l.table("personas"))
    p = l.latest_posts(["post_id", "title", "body"]).select("post_id", "title", "body")
    return scoring.score_personas(p, panel, concurrency=5).drop("title", "body")


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late posts land after creation, per asset and subreddit."""
    l = _landed(spark, root)
    first = posts.first_posts(l.table("raw_posts"), ["subreddit", "title", "body", "created_at"])
    members = search.first_search(search.match_posts(first, l.catalog()), ["created_at", "fetched_at"])
    # Exact medians read their input several times, so the narrow rows are written once.
    return post_stats.landing_latency(runs.materialize(members, f"{new_run_dir(spark, 'landing-latency')}/posts"))


def top_discussed_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-commented posts per asset and UTC day."""
    l = _landed(spark, root)
    members = search.union_dedup_posts(l.latest_posts([*MEMBER_COLUMNS, "num_comments"]), l.catalog())
    return post_stats.top_discussed_posts(members, 10)


def approx_daily_posts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct posts per asset and UTC day."""
    return post_stats.approx_daily_posts(_landed(spark, root).members())


def approx_confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate confidence quantiles per asset and baseline label."""
    l = _landed(spark, root)
    return post_stats.approx_confidence_quantiles(l.scored_posts().withColumn("sentiment", F.lower("sentiment")).where(F.col("sentiment_score").isNotNull()))


def late_post_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Hourly measures that change once late posts are counted (24 hour cut-off)."""
    l = _landed(spark, root)
    return post_stats.late_post_restatement(l.scored_posts("first_fetched_at"), 24)


# --- hourly tables ----------------------------------------------------------------------------


def hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and hour: mean baseline score, post count, mean confidence."""
    return hourly.hourly_sentiment(_landed(spark, root).scored_posts())


def hourly_personas(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and hour: mean persona scores, mean divergence and post count."""
    l = _landed(spark, root)
    return hourly.hourly_personas(l.persona_posts(), l.persona_keys())


MERGE_COLUMNS = ["asset", "hour", "open", "high", "low", "close", "volume", "number_of_trades", "average_sentiment", "mentions", "average_confidence"]


def merge_market_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles left-joined with hourly post sentiment, zeros where no posts."""
    return _combined(_landed(spark, root)).select(*MERGE_COLUMNS)


def merge_returns_personas(spark: SparkSession, root: str) -> DataFrame:
    """Combined table with forward returns and hourly persona means (gaps stay null)."""
    l = _landed(spark, root)
    personas = [f"{p}_avg_score" for p in l.persona_keys()]
    columns = ["asset", "hour", "close", "average_sentiment", "mentions", "forward_return", *personas, "persona_divergence_avg"]
    return l.panel_returns().where("is_candle").select(*columns)


def sentiment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily and whole-history sentiment summaries per asset."""
    return hourly.sentiment_rollup(_combined(_landed(spark, root)))


# --- backtest ---------------------------------------------------------------------------------


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and hour, the one-row-ahead return."""
    return backtest.forward_return(_combined(_landed(spark, root)), 1).select("asset", "hour", "close", "forward_return")


def _persona_card(l: Landed) -> DataFrame:
    return backtest.predictiveness(l.panel_returns(), l.score_sources(), 1, l.persona_keys(), presence=("is_candle", "is_judged"))


def predictiveness(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard of the baseline and every persona per asset."""
    return _persona_card(_landed(spark, root))


def rank_sources(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard ranked per asset by correlation."""
    return backtest.rank_sources(_persona_card(_landed(spark, root)))


def min_mentions_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Baseline measures as the minimum hourly post count rises from 1 to 10."""
    return backtest.min_mentions_sweep(backtest.forward_return(_combined(_landed(spark, root)), 1))


def multi_horizon_predictiveness(spark: SparkSession, root: str) -> DataFrame:
    """Baseline measures for every horizon from 1 to 24 rows."""
    return backtest.multi_horizon_predictiveness(_combined(_landed(spark, root)))


def walk_forward_predictiveness(spark: SparkSession, root: str) -> DataFrame:
    """Baseline measures on an expanding window, month by month."""
    return backtest.walk_forward_predictiveness(backtest.forward_return(_combined(_landed(spark, root)), 1))


def as_known_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Baseline measures from what had arrived when each hour closed, beside those in hindsight.

    A post counts in the hour in which both its first landing and its first
    usable score had arrived; what comes later never changes that.
    """
    l = _landed(spark, root)
    first = posts.first_posts(l.table("raw_posts"), ["subreddit", "title", "body"])
    scored = first.join(classifier.first_scores(l.table("classifier_outputs")), "post_id")
    scored = scored.withColumn("known_at", F.greatest("fetched_at", "scored_at")).drop("fetched_at", "scored_at")
    members = search.first_search(search.match_posts(scored, l.catalog()), ["known_at", "sentiment_score"])
    known = members.groupBy("asset", C.floor_to_hour("known_at", l.tz).alias("hour")).agg(F.avg("sentiment_score").alias("score"))
    return backtest.known_and_hindsight(backtest.forward_return(_combined(l), 1), known)


PANEL_SPLIT = datetime(2024, 10, 1, tzinfo=timezone.utc)


def panel_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A linear forecast from all score sources, learned from hours before the split and tested from there on.

    The weights are written to the run folder.
    """
    l, out = _landed(spark, root), new_run_dir(spark, "panel-model")
    sources = list(l.score_sources().values())
    usable = F.when((F.col("mentions") >= 1) & (C.nan_to_null("forward_return") != -1), F.col("forward_return"))
    rows = l.panel_returns().where("is_candle").select("asset", "hour", *sources, usable.alias("forward_return"))
    rows = runs.materialize(rows, f"{out}/hours")
    is_test = F.col("hour") >= F.lit(PANEL_SPLIT)
    weights = forecast.fit_ridge(rows.where(~is_test & F.col("forward_return").isNotNull()), sources, "forward_return")
    spark.createDataFrame(list((weights or {}).items()), "predictor string, weight double").write.parquet(f"{out}/weights")
    predicted = forecast.forecast(weights) if weights else F.lit(None).cast("double")
    return backtest.forecast_test(rows, predicted, is_test)


def trading_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Profit, drawdown and trades per asset and score source when trading in the direction of the score."""
    l = _landed(spark, root)
    sources = l.score_sources()
    rows = l.panel_returns()
    judged = F.max("is_judged").over(Window.partitionBy("asset"))
    rows = rows.withColumn("judged", F.coalesce(judged, F.lit(False))).where("is_candle")
    scores = rows.select("asset", "hour", "forward_return", "judged", *[F.col(c).alias(s) for s, c in sources.items()])
    scores = scores.unpivot(["asset", "hour", "forward_return", "judged"], list(sources), "source", "score")
    return trading.trading_rule(scores.where(F.col("judged") | (F.col("source") == backtest.BASELINE_SOURCE)))


# --- signals ----------------------------------------------------------------------------------


def price_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Hours where sentiment and recent price trend disagree by enough."""
    d = signals.price_divergence(_combined(_landed(spark, root)))
    return d.select("asset", "hour", "close", "average_sentiment", "mentions", "price_trend", "sentiment_price_divergence")


def volume_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose post count jumps far above its trailing window."""
    return signals.volume_bursts(_combined(_landed(spark, root))).select("asset", "hour", "mentions", "mentions_zscore", "volume_burst")


def flagged_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours carrying either anomaly flag."""
    return signals.flagged_hours(signals.hourly_signals(_combined(_landed(spark, root))))


def burst_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set the posts of each burst hour apart from the asset's other posts."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "burst-words")
    scored = runs.materialize(l.scored_posts().select("asset", "post_id", "hour", "title", "body", "sentiment_score", "confidence"), f"{out}/posts")
    bursts = signals.volume_bursts(combined_table(l.hourly_candles(), scored)).where("volume_burst")
    return words.telling_words(scored, runs.materialize(bursts.select("asset", "hour"), f"{out}/hours"))


def signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: hours and flagged hours of each kind."""
    return signals.signal_counts(signals.hourly_signals(_combined(_landed(spark, root))))


def signal_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Flagged hours per asset over a grid of thresholds."""
    return signals.signal_threshold_sweep(_combined(_landed(spark, root)))


def coordinated_timing(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute bins holding at least three of an asset's posts."""
    return signals.coordinated_timing(_landed(spark, root).members())


# --- runs -------------------------------------------------------------------------------------


def hourly_sentiment_run(spark: SparkSession, root: str) -> DataFrame:
    """The default run: combined hourly table per asset, with a stored snapshot and CSV export."""
    res = runs.default_run(_landed(spark, root), new_run_dir(spark, "hourly-run"))
    return res.combined


def self_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """The default run with scoring inside: posts without a usable score are scored first, then rolled up."""
    out = new_run_dir(spark, "self-scoring-run")
    scorer = PostScorer(score_table(spark, f"{out}/scores"))
    res = runs.default_run(_landed(spark, root), out, snapshot=False, export=False, scorer=scorer)
    return res.combined.select("asset", "hour", "close", "average_sentiment", "mentions", "newly_scored", "average_confidence")


def persona_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """Hourly persona means with scoring inside: missing and failed judgements are asked for first."""
    l, out = _landed(spark, root), new_run_dir(spark, "persona-scoring-run")
    scorer = PanelScorer(reply_table(spark, f"{out}/replies"), replies.persona_panel(l.table("personas")))
    scored = runs.materialize(l.scored_posts().select("asset", "post_id", "hour", "title", "body"), f"{out}/posts")
    judged = scored.select("asset", "post_id", "hour").join(scorer.judge(scored, l.persona_wide(), out), "post_id")
    calls = judged.groupBy("asset", "hour").agg(F.sum("new_calls").alias("new_calls"))
    return hourly.hourly_personas(judged, l.persona_keys()).join(calls, ["asset", "hour"])


def deleted_post_purge(spark: SparkSession, root: str) -> DataFrame:
    """The landed tables without posts that were deleted on the forum, written to a run folder; returns what was removed."""
    l, out = _landed(spark, root), new_run_dir(spark, "purge")
    deleted = runs.materialize(purge.deleted_posts(l.table("raw_posts")), f"{out}/deleted_posts")
    for name, key in (("raw_posts", "id"), ("classifier_outputs", "post_id"), ("persona_replies", "post_id")):
        purge.purge(l.table(name), deleted, key).write.parquet(f"{out}/landed/{name}.parquet")
    return purge.purge_report(deleted, l.table("classifier_outputs"), l.table("persona_replies"))


def persona_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """The persona run: every source ranked by how well it predicts the next hour."""
    res = runs.persona_run(_landed(spark, root), new_run_dir(spark, "persona-run"))
    return res.scorecard


def live_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagged hours and coordinated-timing bins of a run."""
    l = _landed(spark, root)
    res = runs.default_run(l, new_run_dir(spark, "live-signals"), snapshot=False, export=False)
    members = res.scored_posts.select("asset", "post_id", "created_at")
    return runs.live_signal_report(res.combined, members)


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """A run's combined table appended as one snapshot file per asset; returns the keys."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "snapshot")
    res = runs.default_run(l, out, snapshot=False, export=False)
    full = spark.read.parquet(f"{out}/combined")
    return _write_snapshot(full, f"{out}/history", datetime.now(timezone.utc), l.tz)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """A run's combined table exported as headed CSV per asset."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "export")
    runs.default_run(l, out, snapshot=False, export=False)
    full = spark.read.parquet(f"{out}/combined")
    return _export_csv(full, f"{out}/export/combined", SNAPSHOT_COLUMNS, l.tz)


def persona_posts_export(spark: SparkSession, root: str) -> DataFrame:
    """The post-level table with persona columns exported as headed CSV per asset."""
    l = _landed(spark, root)
    out = new_run_dir(spark, "persona-export")
    pp = runs.materialize(l.persona_posts(), f"{out}/persona_posts", ["asset"])
    return _export_csv(pp, f"{out}/export/persona_posts", [c for c in pp.columns if c != "asset"], l.tz)


# --- reports kept beside ingestion ------------------------------------------------------------


def classifier_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier model: rows with an error, a null label or an unknown label."""
    return classifier.classifier_failure_report(_landed(spark, root).table("classifier_outputs"))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed kline payloads that give no candles, with the verdict that set them aside."""
    l = _landed(spark, root)
    return klines.quarantined_payloads(l.table("kline_payloads"), l.table("coins"))


# --- further analyses -------------------------------------------------------------------------


def persona_baseline_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and persona, how closely the persona's hourly mean tracks the baseline classifier."""
    l = _landed(spark, root)
    keys = l.persona_keys()
    hours = l.panel_hours()
    return backtest.source_correlation(hours, keys)


def forum_predictiveness(spark: SparkSession, root: str) -> DataFrame:
    """Baseline predictiveness per asset and forum, telling the general forum from the asset's own."""
    l = _landed(spark, root)
    returns = backtest.forward_return(_combined(l), 1)
    return backtest.forum_predictiveness(l.scored_posts(), returns, 1)


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean next-hour return after divergence hours, burst hours and unflagged hours, per asset."""
    sig = signals.hourly_signals(backtest.forward_return(_combined(_landed(spark, root)), 1))
    return signals.returns_after_flags(sig)


def persona_panel_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per persona and month, the share of each label among valid replies, to catch a panel shift."""
    return personas.persona_panel_drift(replies.latest_replies(_landed(spark, root).table("persona_replies")))


def burst_cluster_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, how many burst hours hold coordinated-timing bins (organic versus coordinated bursts)."""
    l = _landed(spark, root)
    bursts = signals.volume_bursts(_combined(l))
    return signals.burst_cluster_overlap(bursts, signals.coordinated_timing(l.members()), l.tz)


def sentiment_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """The run's combined table without the optional snapshot and export (post-level table still written once)."""
    res = runs.default_run(_landed(spark, root), new_run_dir(spark, "pipeline"), snapshot=False, export=False)
    return res.combined


def signal_report(spark: SparkSession, root: str) -> DataFrame:
    """A run's flagged hours and timing bins, each row carrying its asset's flag totals."""
    l = _landed(spark, root)
    res = runs.default_run(l, new_run_dir(spark, "signal-report"), snapshot=False, export=False)
    return runs.signal_report(res.combined, res.scored_posts.select("asset", "post_id", "created_at"))
