"""Physical-plan properties the jobs rely on at scale, and invariants of the results."""

import os
import re

import pytest

from frame_compare import diff, spark_rows
from moodtide.plans import queries as q
from moodtide.plans.pipeline import Landed
from moodtide.sources import klines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hourly_sentiment_shuffles_three_times_and_prunes_columns(no_aqe, data_dir):
    plan = _plan(q.hourly_sentiment(no_aqe, os.path.join(data_dir, "sf0.01")))
    # Posts by id, scores by post id, hourly rows by (asset, hour); nothing else.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "raw_posts" in line][0]
    assert "permalink" not in scan and "url#" not in scan


def test_both_hourly_flags_share_one_window_exchange(no_aqe, data_dir):
    plan = _plan(q.flagged_hours(no_aqe, os.path.join(data_dir, "sf0.01")))
    # The window exchange is the one partitioned by asset alone.
    assert len(re.findall(r"Exchange hashpartitioning\(asset#\d+, \d+\)", plan)) == 1


def test_payload_bodies_are_parsed_once(no_aqe, data_dir):
    l = Landed(no_aqe, os.path.join(data_dir, "sf0.01"))
    plan = _plan(l.hourly_candles())
    assert plan.count("from_json") == 1
    # The interval filter reaches the payload scan.
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "kline_payloads" in line][0]
    assert "EqualTo(interval,1h)" in scan
    assert _plan(klines.payload_validation(l.table("kline_payloads"), l.table("coins"))).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["predictiveness", "rank_sources", "merge_returns_personas", "trading_rule_backtest", "persona_baseline_correlation", "late_post_restatement", "scoring_worklist"]
)
def test_posts_are_read_once(no_aqe, data_dir, name):
    plan = _plan(getattr(q, name)(no_aqe, os.path.join(data_dir, "sf0.001")))
    assert len([line for line in plan.split("\n") if "FileScan parquet" in line and "raw_posts" in line]) == 1


def test_top_k_runs_before_the_shuffle(no_aqe, data_dir):
    plan = _plan(q.top_discussed_posts(no_aqe, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = spark_rows(q.rank_sources(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    b = spark_rows(q.rank_sources(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not diff(a, b)


def test_approximate_counts_stay_within_bounds(spark, data_dir):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.1")
    approx = q.approx_daily_posts(spark, root)
    exact = Landed(spark, root).members().groupBy("asset", F.to_date("created_at").alias("day")).agg(F.countDistinct("post_id").alias("n"))
    joined = approx.join(exact, ["asset", "day"], "full").collect()
    assert joined and all(r.n is not None and r.approx_posts is not None for r in joined)
    errors = sorted(abs(r.approx_posts - r.n) / r.n for r in joined)
    within = sum(e <= 0.05 for e in errors) / len(errors)
    assert within >= 0.95, (within, errors[-5:])


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    l = Landed(spark, root)
    rows = q.approx_confidence_quantiles(spark, root).collect()
    scored = l.scored_posts().where("sentiment_score is not null and confidence is not null").collect()
    by = {}
    for r in scored:
        by.setdefault((r.asset, r.sentiment.lower()), []).append(r.confidence)
    for r in rows:
        values = sorted(by[(r.asset, r.sentiment)])
        n = len(values)
        assert r.scored_posts == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n


def test_distributed_rank_matches_a_sort(spark):
    from pyspark.sql import functions as F

    from moodtide.operators.ranks import lower_median, ranked_within_groups

    # One hot group with most rows, a few small ones, repeated values and an odd row with a null value.
    rows = [("hot", f"p{i:04d}", float(i % 37)) for i in range(900)] + [("a", "x", 5.0), ("a", "y", 1.0), ("b", "z", 2.0)]
    rows.append(("a", "w", None))
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = {(r.g, r.id): r._rank for r in ranked_within_groups(df, ["g"], ["v", "id"], F.floor(F.col("v") / 5)).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (r[2] is not None, r[2] if r[2] is not None else 0, r[1]))
        for i, r in enumerate(members):
            expected[(g, r[1])] = i + 1
    assert got == expected
    med = {r.g: r.median for r in lower_median(df.where(F.col("v").isNotNull()), ["g"], "v", "id", width=5).collect()}
    hot = sorted(float(i % 37) for i in range(900))
    assert med == {"hot": hot[(900 - 1) // 2], "a": 1.0, "b": 2.0}


def test_half_hour_zone_keeps_posts_and_candles_aligned(spark, data_dir):
    from pyspark.sql import functions as F

    from moodtide.plans.pipeline import combined_table

    l = Landed(spark, os.path.join(data_dir, "sf0.01"), tz="Asia/Kolkata")
    c = combined_table(l.hourly_candles(), l.scored_posts())
    minutes = {r[0] for r in c.select(F.minute("hour")).distinct().collect()}
    assert minutes == {30}
    assert c.agg(F.sum("mentions")).first()[0] > 0


# Jobs that write a run folder when called; their plans are checked through the runs' tests.
WRITING_JOBS = {
    "candle_ingest",
    "post_ingest",
    "classifier_output_ingest",
    "persona_reply_ingest",
    "scored_posts",
    "hourly_sentiment_run",
    "persona_backtest_run",
    "live_signal_report",
    "write_snapshot",
    "export_csv",
    "persona_posts_export",
    "sentiment_pipeline",
    "signal_report",
    "self_scoring_run",
    "stored_history_backtest",
    "panel_model_backtest",
    "burst_words",
    "persona_reply_latency",
    "persona_scoring_run",
    "deleted_post_purge",
    "landing_latency",
}
SCORING_JOBS = {"score_sentiment", "score_personas"}


def _catalog_jobs():
    import inspect

    from pyspark.sql import SparkSession

    out = []
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if fn.__module__ != q.__name__ or name.startswith("_") or name in WRITING_JOBS:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) == 2 and params[0].annotation in (SparkSession, "SparkSession"):
            out.append(name)
    return sorted(out)


@pytest.mark.parametrize("name", _catalog_jobs())
def test_no_cross_join_and_python_only_for_scoring(spark, data_dir, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    uses_python = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert uses_python == (name in SCORING_JOBS)
