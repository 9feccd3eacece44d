"""Snapshot and export round trips, and the batch-scoring path."""

import os
import sys
from datetime import datetime, timedelta, timezone

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from frame_compare import diff, spark_rows
from moodtide.operators import history, scoring
from moodtide.plans import queries as q
from moodtide.sources import snapshots

T0 = datetime(2024, 3, 10, 5, 0, tzinfo=timezone.utc)


def _combined(spark, asset="bitcoin", n=5, start=T0):
    rows = []
    for i in range(n):
        h = start + timedelta(hours=i)
        rows.append((asset, h, h, 1.0 + i, 2.0, 0.5, 1.5 + i, 10.0, h + timedelta(minutes=59, seconds=59, milliseconds=999),
                     100.0, 7, 4.0, 40.0, "0", 0.25 * (i % 3), i % 2, 0.75))
    return spark.createDataFrame(
        rows,
        "asset string, hour timestamp, open_time timestamp, open double, high double, low double, close double, volume double, "
        "close_time timestamp, quote_asset_volume double, number_of_trades bigint, taker_buy_base_volume double, "
        "taker_buy_quote_volume double, ignore string, average_sentiment double, mentions bigint, average_confidence double",
    )


def test_snapshot_write_and_read_back(spark, scratch_dir):
    df = _combined(spark).unionByName(_combined(spark, "solana", 3))
    w = datetime(2024, 3, 10, 12, 30, 5, tzinfo=timezone.utc)
    keys = {r.asset: (r.snapshot_key, r.row_count) for r in snapshots.write_snapshot(df, f"{scratch_dir}/h", w).collect()}
    assert keys["bitcoin"] == ("sentiment/bitcoin/dt=2024-03-10/bitcoin_20240310T123005Z.csv", 5)
    assert os.path.isfile(f"{scratch_dir}/h/{keys['solana'][0]}")
    with pytest.raises(Exception):
        snapshots.write_snapshot(df, f"{scratch_dir}/h", w)
    # A second, older-layout file (four columns) for the same asset.
    older = f"{scratch_dir}/h/sentiment/bitcoin/dt=2024-03-09/bitcoin_20240309T000000Z.csv"
    os.makedirs(os.path.dirname(older))
    with open(older, "w") as fh:
        fh.write("hour,close,average_sentiment,mentions\n2024-03-10 00:00:00-05:00,9.0,0.1,1.0\n2024-03-10 01:00:00-05:00,9.5,0.2,2.0\n")
    rows = snapshots.read_snapshot_files(spark, f"{scratch_dir}/h")
    parsed = history.parse_snapshot_rows(rows)
    assert parsed.count() == 10
    hist = history.compact_history(parsed)
    got = {(r.asset, r.hour.replace(tzinfo=timezone.utc)): r for r in hist.collect()}
    # The newer file wins the shared hour and keeps every value; the older one fills no gaps.
    shared = got[("bitcoin", T0)]
    assert (shared.close, shared.mentions, shared.number_of_trades) == (1.5, 0, 7)
    assert got[("bitcoin", T0 + timedelta(hours=1))].open == 2.0
    assert got[("bitcoin", T0 - timedelta(hours=0))].snapshot_key.endswith("20240310T123005Z.csv")
    assert len([k for k in got if k[0] == "bitcoin"]) == 5
    back = parsed.where(F.col("snapshot_key").endswith("T123005Z.csv")).select("asset", "hour", "close", "average_sentiment", "mentions")
    assert not diff(spark_rows(back), spark_rows(df.select("asset", "hour", "close", "average_sentiment", "mentions")))


def test_missing_history_root_gives_empty_typed_table(spark, scratch_dir):
    rows = snapshots.read_snapshot_files(spark, f"{scratch_dir}/nothing-here")
    assert rows.count() == 0 and "snapshot_key" in rows.columns
    assert history.compact_history(history.parse_snapshot_rows(rows)).count() == 0


def test_export_round_trips_awkward_text(spark, scratch_dir):
    # Invented post text with commas, quotes, newlines, edge spaces and empty strings.
    rows = [
        ("bitcoin", "p1", "  lead and trail  ", 'say "hi", ok', T0),
        ("bitcoin", "p2", "", None, T0 + timedelta(hours=1)),
        ("solana", "p3", "line one\nline two", " ", T0),
    ]
    df = spark.createDataFrame(rows, "asset string, post_id string, title string, body string, created_at timestamp")
    out = snapshots.export_csv(df, f"{scratch_dir}/x", ["post_id", "title", "body", "created_at"])
    assert {r.asset: r.row_count for r in out.collect()} == {"bitcoin": 2, "solana": 1}
    back = snapshots.read_csv_export(spark, f"{scratch_dir}/x", df.schema)
    assert not diff(spark_rows(back, df.columns), spark_rows(df))
    text = open([os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch_dir}/x/asset=bitcoin") for f in fs if f.endswith(".csv")][0]).read()
    assert "+00:00" in text or "-05:00" in text or "-04:00" in text


class _CountingClassifier(scoring.KeywordClassifier):
    """Made-up failing rows: any text containing 'boom' raises."""

    def __call__(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("batch failed")
        return super().__call__(texts)


def _failing_factory():
    return _CountingClassifier()


# Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_score_sentiment_isolates_failing_rows(spark):
    posts = spark.createDataFrame(
        [("a", "gains and more with friends", None), ("b", "boom", "of on by"), ("c", "of the day", ""), ("d", None, None)],
        "post_id string, title string, body string",
    ).repartition(1)
    got = {r.post_id: r for r in scoring.score_sentiment(posts, _failing_factory).collect()}
    assert (got["a"].sentiment, got["a"].sentiment_score) == ("positive", 1)
    assert got["b"].sentiment is None and got["b"].confidence is None and got["b"].sentiment_score is None
    assert (got["c"].sentiment, got["c"].sentiment_score) == ("negative", -1)
    assert (got["d"].text, got["d"].sentiment) == (" ", "neutral")
    assert 0.0 <= got["a"].confidence <= 1.0


def test_score_sentiment_query_matches_its_rule(spark, data_dir):
    import duckdb

    root = os.path.join(data_dir, "sf0.001")
    got = {r.post_id: (r.sentiment, r.sentiment_score) for r in q.score_sentiment(spark, root).collect()}
    con = duckdb.connect()
    sql = f"""
    WITH p AS (SELECT id, arg_max(coalesce(title,'') || ' ' || coalesce(selftext,''), fetched_at) AS text FROM read_parquet('{root}/raw_posts.parquet') GROUP BY id),
    t AS (SELECT id, regexp_split_to_array(lower(left(text, 512)), '[^a-z]+') AS toks FROM p)
    SELECT id, len(list_filter(toks, lambda x: x IN ('and','with','for'))) AS a, len(list_filter(toks, lambda x: x IN ('of','on','by'))) AS b FROM t"""
    for pid, a, b in con.sql(sql).fetchall():
        want = ("positive", 1) if a > b else (("negative", -1) if a < b else ("neutral", 0))
        assert got[pid] == want, pid


def test_score_personas_failure_nulls_one_persona(spark):
    # Made-up persona prompts for the test.
    panel = [("bull", "always up"), ("bear", "always down"), ("quant", "numbers")]
    # Made-up text; the stand-in client times out on some (length, persona) pairs.
    n = 53 * 3 - 1
    posts = spark.createDataFrame([("a", "x" * n, None), ("b", "and with", "for")], "post_id string, title string, body string")
    got = {r.post_id: r for r in scoring.score_personas(posts, panel).collect()}
    a = got["a"]
    failed = [k for k, _ in panel if getattr(a, f"{k}_score") is None]
    assert len(failed) == 1 and a.persona_divergence is None
    assert all(getattr(got["b"], f"{k}_score") is not None for k, _ in panel) and got["b"].persona_divergence is not None


def test_history_backtest_over_written_snapshots(spark, data_dir, scratch_dir):
    from moodtide.plans import runs
    from moodtide.plans.pipeline import Landed

    empty = runs.history_backtest_from_root(spark, f"{scratch_dir}/no-history")
    assert empty.count() == 0
    assert empty.columns == ["asset", "source", "correlation", "hit_rate", "sample_size", "rank", "total_hours", "hours_with_mentions"]
    res = runs.default_run(Landed(spark, os.path.join(data_dir, "sf0.001")), f"{scratch_dir}/run", datetime(2024, 6, 1, tzinfo=timezone.utc))
    card = runs.history_backtest_from_root(spark, f"{scratch_dir}/run/history")
    assets = {r.asset for r in res.combined.select("asset").distinct().collect()}
    got = {r.asset: r for r in card.collect()}
    assert set(got) == assets
    per_asset = {r.asset: r["count"] for r in res.combined.groupBy("asset").count().collect()}
    assert all(got[a].total_hours == per_asset[a] and got[a].rank == 1 for a in assets)


class _CountingFactory:
    """Builds a keyword classifier that adds each text it scores to an accumulator."""

    def __init__(self, calls):
        # No cache key: each task builds its own scorer, so every task's
        # accumulator updates are reported.
        self.calls = calls
        self.cache_key = None

    def __call__(self):
        calls = self.calls

        class Counted(scoring.KeywordClassifier):
            def __call__(self, texts):
                calls.add(len(texts))
                return super().__call__(texts)

        return Counted()


def test_one_classifier_call_per_post(spark, data_dir):
    from moodtide.sources import posts as posts_src
    from moodtide.sources.tables import read_table

    calls = spark.sparkContext.accumulator(0)
    latest = posts_src.latest_posts(read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_posts")).select("post_id", "title", "body")
    scored = scoring.score_sentiment(latest, _CountingFactory(calls))
    n = len(scored.collect())
    assert calls.value == n == latest.count()


class _PeakClient:
    """A made-up persona client that records the most calls it saw in flight at once."""

    def __init__(self, peak):
        import threading

        self.peak = peak
        self.lock = threading.Lock()
        self.now = 0
        self.best = 0

    def __call__(self, persona_index, system_prompt, prompt):
        import json
        import time

        with self.lock:
            self.now += 1
            if self.now > self.best:
                self.peak.add(self.now - self.best)
                self.best = self.now
        time.sleep(0.002)
        with self.lock:
            self.now -= 1
        return json.dumps({"sentiment": "neutral", "reasoning": "made up"})


class _PeakFactory:
    def __init__(self, peak):
        self.peak = peak
        self.cache_key = None

    def __call__(self):
        return _PeakClient(self.peak)


def test_persona_calls_respect_the_concurrency_bound(spark):
    peak = spark.sparkContext.accumulator(0)
    # Made-up posts; one task, so the recorded peak is that task's own.
    posts = spark.createDataFrame([(f"p{i}", f"title {i}", None) for i in range(60)], "post_id string, title string, body string").coalesce(1)
    out = scoring.score_personas(posts, [("a", "x"), ("b", "y")], _PeakFactory(peak), concurrency=3)
    assert len(out.where("a_score = 0 and b_score = 0").collect()) == 60
    assert 1 <= peak.value <= 3


def test_snapshot_files_of_any_column_order_and_count(spark, scratch_dir):
    # Made-up files: an unknown first column, the hour in position 42, and a file without hours.
    folder = f"{scratch_dir}/h/sentiment/zephyrium/dt=2024-03-01"
    os.makedirs(folder)
    wide = [f"x{i}" for i in range(41)] + ["hour", "close"]
    files = {
        "a.csv": "asset,close,hour\nzephyrium,2.5,2024-03-01 00:00:00-05:00\n",
        "b.csv": ",".join(wide) + "\n" + ",".join(["1"] * 41 + ["2024-03-01 01:00:00-05:00", "3.5"]) + "\n",
        "c.csv": "close,mentions\n1.0,2\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    rows = snapshots.read_snapshot_files(spark, f"{scratch_dir}/h").select("hour", "close", "mentions").orderBy("hour").collect()
    assert [tuple(r) for r in rows] == [("2024-03-01 00:00:00-05:00", "2.5", None), ("2024-03-01 01:00:00-05:00", "3.5", None)]
    bad = snapshots.unreadable_snapshots(spark, f"{scratch_dir}/h").collect()
    assert [r.snapshot_key for r in bad] == ["sentiment/zephyrium/dt=2024-03-01/c.csv"]


def test_unlimited_search_ranks_equal_a_window_rank(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from moodtide.operators.search import limit_matches

    posts = spark.read.parquet(f"{data_dir}/sf0.01/raw_posts.parquet").dropDuplicates(["id"])
    m = posts.select(
        F.lit("x").alias("asset"), "subreddit", F.lit("t").alias("search_term"), F.col("id").alias("post_id"),
        F.timestamp_micros((F.col("created_utc") * 1000000).cast("long")).alias("created_at"),
    )
    w = Window.partitionBy("subreddit").orderBy(F.desc("created_at"), "post_id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = limit_matches(m, window_days=None, row_limit=None).withColumn("plain", F.row_number().over(w))
        assert ranked.where("rank != plain").count() == 0 and ranked.count() == m.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
