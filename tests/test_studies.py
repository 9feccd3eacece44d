"""Backtests, worklists and reports on small rows with answers worked out by hand."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.operators import backtest, forecast, history, trading, words, worklist
from moodtide.sources import classifier, posts, replies
from moodtide.sources.tables import CLASSIFIER_OUTPUTS, PERSONA_REPLIES, RAW_POSTS

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def test_trading_rule_counts_the_fall_from_the_start(spark):
    # Positions 1, 1, -1, 0, 1, 0, so five trades; gains -0.1, 0.3, 0, 0.5, 0 (the price reads zero), 0.
    scores = [0.15, 0.4, -0.15, 0.1, 1.0, None]
    returns = [-0.1, 0.3, 0.0, 0.5, -1.0, None]
    rows = [("a", "s", at(i), s, r) for i, (s, r) in enumerate(zip(scores, returns))]
    rows += [("a", "still", at(0), float("nan"), 0.2), ("a", "short", at(0), -1.0, 0.25), ("a", "short", at(1), -1.0, -0.05)]
    df = spark.createDataFrame(rows, "asset string, source string, hour timestamp, score double, forward_return double")
    got = {r.source: r for r in trading.trading_rule(df).collect()}
    s = got["s"]
    assert (s.hours, s.held_hours, s.trades) == (6, 4, 5)
    assert (s.total_profit, s.max_drawdown, s.hold_profit) == pytest.approx((0.2, 0.1, 0.7))
    assert tuple(got["still"])[2:] == pytest.approx((1, 0, 0, 0.0, 0.0, 0.2))
    assert tuple(got["short"])[2:] == pytest.approx((2, 2, 1, -0.2, 0.25, 0.2))


def test_ridge_weights_solve_the_whole_problem(spark):
    r = np.random.default_rng(4)
    x, y = r.normal(size=(40, 3)), r.normal(size=40)
    x[3, 1] = 0
    rows = [(*map(float, row), float(t)) for row, t in zip(x, y)]
    rows[3] = (rows[3][0], None, *rows[3][2:])  # null counts as 0
    got = forecast.fit_ridge(spark.createDataFrame(rows, "a double, b double, c double, y double"), ["a", "b", "c"], "y")
    # The same minimum as ordinary least squares with one more row per weight that asks it to be 0.
    wide = np.vstack([np.column_stack([x, np.ones(40)]), np.eye(4)[:3]])
    assert list(got.values()) == pytest.approx(np.linalg.lstsq(wide, np.append(y, [0, 0, 0]), rcond=None)[0].tolist())
    assert forecast.fit_ridge(spark.createDataFrame([], "a double, y double"), ["a"], "y") is None


def test_forecast_is_tested_on_later_hours_only(spark):
    rows = [("a", i, float(i), r) for i, r in enumerate([9.0, -9.0, 0.1, -0.1, 0.3, None])] + [("b", 0, 1.0, None)]
    df = spark.createDataFrame(rows, "asset string, at int, average_sentiment double, forward_return double")
    got = {r.asset: r for r in backtest.forecast_test(df, F.lit(0.5), F.col("at") >= 2).collect()}
    a = got["a"]
    assert (a.train_hours, a.test_hours) == (2, 3)
    assert a.model_correlation is None and a.model_hit_rate == pytest.approx(2 / 3)  # a forecast of one value
    assert a.baseline_correlation == pytest.approx(np.corrcoef([2, 3, 4], [0.1, -0.1, 0.3])[0, 1])
    assert tuple(got["b"]) == ("b", 0, 0, None, None, None, None)


def test_known_scores_ignore_what_came_later(spark):
    landed = lambda hour, title: ("p", "f", title, "", 0, T0.timestamp(), "/r", "u", at(hour))
    output = lambda hour, label, model="m": ("p", model, label, 0.5, None, at(hour))
    first = [landed(2, "early")]
    scores = [output(1, "LABEL_2"), output(3, "positive", "m2"), output(3, "Negative", "m1")]
    for late in ([], [landed(5, "edited")]):
        df = posts.first_posts(spark.createDataFrame(first + late, RAW_POSTS), ["title"])
        assert [(r.title, r.fetched_at.hour) for r in df.collect()] == [("early", df.select(F.hour("fetched_at")).first()[0])]
    for late in ([], [output(4, "positive")]):
        assert classifier.first_scores(spark.createDataFrame(scores + late, CLASSIFIER_OUTPUTS)).first().sentiment_score == -1


def test_known_measures_beside_hindsight(spark):
    returns = [("a", at(i), s, m, r) for i, (s, m, r) in enumerate([(1.0, 1, 0.1), (-1.0, 1, 0.2), (0.0, 0, -0.3), (0.0, 0, None)])]
    df = spark.createDataFrame(returns, "asset string, hour timestamp, average_sentiment double, mentions long, forward_return double")
    known = spark.createDataFrame([("a", at(1), 1.0), ("a", at(2), -1.0), ("a", at(3), 1.0), ("a", at(99), 1.0)], "asset string, hour timestamp, score double")
    r = backtest.known_and_hindsight(df, known).first()
    assert (r.known_correlation, r.known_hit_rate, r.known_sample_size) == pytest.approx((1.0, 1.0, 2))
    assert (r.hindsight_correlation, r.hindsight_hit_rate, r.hindsight_sample_size) == pytest.approx((-1.0, 0.5, 2))


def test_worklist_reasons(spark):
    long = "one " + "x" * 600
    landed = {
        "new": [(1, "one")],
        "failed": [(1, "one")],
        "fine": [(1, "one"), (5, "one")],
        "edited": [(1, "one"), (5, "one more")],
        "edited before": [(1, "one more"), (2, "one")],
        "back again": [(1, "one"), (4, "one more"), (5, "one")],
        "edited far down": [(1, long), (5, long + "y")],
        "scored before it landed": [(4, "one"), (5, "one more")],
        "no asset": [(1, "three")],
    }
    rows = [(p, "f", t, None, 0, T0.timestamp(), "/r", "u", at(h)) for p, v in landed.items() for h, t in v for _ in range(2)]
    outputs = [(p, "m", "positive", 0.5, None, at(3)) for p in landed if p not in ("new", "failed")]
    outputs += [("failed", "m", "positive", 0.5, None, at(2)), ("failed", "m", None, None, "timeout", at(3))]
    catalog = spark.createDataFrame([("a", "f", 1, "one", 1), ("b", "f", 1, "more", 1)], "asset string, subreddit string, subreddit_pos int, search_term string, term_pos int")
    got = worklist.scoring_worklist(spark.createDataFrame(rows, RAW_POSTS), spark.createDataFrame(outputs, CLASSIFIER_OUTPUTS), catalog).collect()
    assert {r.post_id: r.reason for r in got} == {"new": "new", "failed": "failed", "edited": "edited", "scored before it landed": "edited"}
    assert {r.post_id: r.text_512 for r in got}["edited"] == "one more " and len(got) == 4


def test_worklist_deals_a_busy_post_over_many_tasks(spark):
    raw = spark.createDataFrame([], RAW_POSTS)
    catalog = spark.createDataFrame([], "asset string, subreddit string, subreddit_pos int, search_term string, term_pos int")
    plan = worklist.scoring_worklist(raw, spark.createDataFrame([], CLASSIFIER_OUTPUTS), catalog)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "part" in plan


def test_telling_words(spark):
    # Four posts: "a" in all of them, "b" in three, "c" twice in the busy hour alone, "d" in another hour.
    told = [(1, "A a b", "c"), (1, "a", "C, b!"), (2, "a b", None), (3, "d", "a")]
    rows = [("x", f"p{i}", at(h), t, b) for i, (h, t, b) in enumerate(told)]
    df = spark.createDataFrame(rows, "asset string, post_id string, hour timestamp, title string, body string")
    hours = spark.createDataFrame([("x", at(1)), ("x", at(2))], "asset string, hour timestamp")
    got = [(r["rank"], r.word, r.hour_posts, r.all_posts, r.lift) for r in words.telling_words(df, hours).orderBy("hour", "rank").collect()]
    assert got == [(1, "c", 2, 2, 0.5), (2, "b", 2, 3, 0.25), (1, "b", 1, 3, 0.25)]
    assert words.telling_words(df, hours, k=1).count() == 2


def test_reply_latency_waits_for_retries(spark):
    good, bad = '{"sentiment": "positive", "reasoning": "made up"}', '{"sentiment": "bullish", "reasoning": "made up"}'
    told = [("p0", 1, bad), ("p0", 1, bad), ("p0", 2, bad), ("p0", 4, good), ("p0", 5, good), ("unlanded", 1, bad), ("unlanded", 2, good)]
    told += [(f"q{i}", 1 + i, good) for i in range(1, 20)]
    rows = [(p, "k", "succeeded", reply, at(h)) for p, h, reply in told]
    landed = [(p, "f", "t", "", 0, T0.timestamp(), "/r", "u", at(h)) for p in {t[0] for t in told} - {"unlanded"} for h in (1, 3)]
    pairs = replies.reply_latencies(spark.createDataFrame(rows, PERSONA_REPLIES), spark.createDataFrame(landed, RAW_POSTS))
    panel = spark.createDataFrame([("k",), ("silent",)], "persona_key string")
    got = {r.persona_key: tuple(r)[1:] for r in replies.persona_reply_latency(pairs, panel).collect()}
    # Latencies in hours: 3 and 1 to 19, so 3 twice; the 10th of 20 is 9, the 19th is 18. Retries: two of p0, one of the unlanded post.
    assert got == {"k": (20, 9 * 3600.0, 18 * 3600.0, 19 * 3600.0, 3, 2, pytest.approx(2 / 3)), "silent": (0, None, None, None, 0, 0, None)}


def test_reconciliation_of_two_histories(spark):
    columns = "asset string, hour timestamp, close double, average_sentiment double, mentions long"
    nan = float("nan")
    stored = [(0, 100.0, 0.5, 1), (1, 100.0, None, None), (2, 100.0, 0.5, 1), (3, None, 0.0, 0), (4, nan, 0.0, 0), (5, 1.0, 0.1, 2), (7, 1.0, 0.0, 0)]
    rebuilt = [(0, 100.009, 0.5, 1), (1, 100.0, 0.0, 0), (2, 100.02, 0.5, 1), (3, 5.0, 0.0, 0), (4, None, 0.0, 0), (5, 1.0, 0.1, 3), (6, 1.0, 0.0, 0)]
    frames = [spark.createDataFrame([("a", at(h), *v) for h, *v in side], columns) for side in (stored, rebuilt)]
    got = {int((r.hour.timestamp() - T0.timestamp()) / 3600): (r.status, r.stored_close, r.rebuilt_close) for r in history.reconcile_history(*frames).collect()}
    assert got == {2: ("changed", 100.0, 100.02), 3: ("changed", None, 5.0), 5: ("changed", 1.0, 1.0), 6: ("missing", None, 1.0), 7: ("extra", 1.0, None)}


def test_deleted_posts_leave_every_table(spark):
    from moodtide.operators import purge

    texts = {
        "gone": ["full text", "[removed]", "text again", "[deleted]", "[removed]"],
        "always gone": ["[deleted]"],
        "back": ["[removed]", "text"],
        "no marker": ["it says [deleted]", " [deleted]"],
        "null": [None],
    }
    rows = [(p, "f", "t", b, 0, 0.0, "/r", "u", at(i)) for p, bodies in texts.items() for i, b in enumerate(bodies) for _ in range(2)]
    raw = spark.createDataFrame(rows, RAW_POSTS)
    outputs = spark.createDataFrame([(p, "m", None, None, None, at(0)) for p in ("gone", "gone", "back")] + [(None, "m", None, None, None, at(0))], CLASSIFIER_OUTPUTS)
    answers = spark.createDataFrame([("always gone", "k", "errored", None, at(0))], PERSONA_REPLIES)
    deleted = purge.deleted_posts(raw)
    got = {r.post_id: tuple(r)[1:] for r in purge.purge_report(deleted, outputs, answers).withColumn("deleted_since", F.unix_seconds("deleted_since")).collect()}
    since = lambda hours: int(at(hours).timestamp())
    assert got == {"gone": ("[removed]", since(3), 10, 2, 0), "always gone": ("[deleted]", since(0), 2, 0, 1)}
    left = purge.purge(raw, deleted, "id")
    assert {r.id for r in left.collect()} == {"back", "no marker", "null"} and left.count() == 10
    assert purge.deleted_posts(left).count() == 0
    assert sorted(str(r.post_id) for r in purge.purge(outputs, deleted, "post_id").collect()) == ["None", "back"]
