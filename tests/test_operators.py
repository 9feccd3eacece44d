"""Operator cases on small hand-built frames, including odd rows."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodtide.operators import backtest, history, hourly, search, signals
from moodtide.plans.pipeline import combined_table
from moodtide.sources import catalog as catalog_src
from moodtide.sources import klines, posts, replies

T0 = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)


def hours(n, start=T0):
    return [start + timedelta(hours=i) for i in range(n)]


def coins(spark):
    return spark.createDataFrame(
        [("bitcoin", "BTC", "BTCUSDT", ["bitcoin", "btc", "$btc"], ["CoinCommons", "Bitcoin"]),
         ("solana", "SOL", "SOLUSDT", ["solana", "sol", "$sol", "sol szn"], ["CoinCommons", "solana"]),
         ("empty", "EMP", "EMPUSDT", [], ["CoinCommons"])],
        "asset string, symbol string, trading_pair string, search_terms array<string>, subreddits array<string>",
    )


def payloads(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, symbol string, interval string, row_limit int, fetched_at timestamp, status_code int, body string")


def test_decode_candle_hour_from_close_time(spark):
    body = '[[1718454600000,"7.25","8.5","7.0","8.0","31.0",1718458199999,"245.5",12,"9.0","71.0","0"]]'
    df = klines.decode_klines(payloads(spark, [(1, "BTCUSDT", "1h", 100, T0, 200, body)]), coins(spark))
    r = df.first()
    assert (r.open, r.close, r.number_of_trades, r.ignore) == (7.25, 8.0, 12, "0")
    # close_time 13:29:59.999 UTC floors to 09:00 New York, i.e. 13:00 UTC.
    assert r.hour.replace(tzinfo=timezone.utc) == datetime(2024, 6, 15, 13, 0, tzinfo=timezone.utc)


def test_payload_validation_verdicts(spark):
    # Made-up payloads for the test, including a deliberately truncated body.
    ok = '[[1700000000000,"1","1","1","1","1",1700003599999,"1",1,"1","1","0"]]'
    rows = [
        (1, "BTCUSDT", "1h", 100, T0, 429, '{"code":-1003}'),
        (2, "BTCUSDT", "1h", 100, T0, 200, None),
        (3, "BTCUSDT", "1h", 100, T0, 200, ok[:-5]),
        (4, "BTCUSDT", "1h", 100, T0, 200, "[]"),
        (5, "xyzusdt", "1h", 100, T0, 200, ok),
        (6, "BTCUSDT", "1h", 100, T0, 200, ok),
        (7, "BTCUSDT", "1h", 100, datetime(2023, 11, 14, 22, 30, tzinfo=timezone.utc), 200, ok),
        (8, "BTCUSDT", "1h", 100, T0, 200, '[[1,"2"]]'),
    ]
    got = {r.payload_id: (r.verdict, r.candles, r.open_candle) for r in klines.payload_validation(payloads(spark, rows), coins(spark)).collect()}
    assert got == {
        1: ("http_error", 0, False),
        2: ("no_body", 0, False),
        3: ("unparsable", 0, False),
        4: ("empty", 0, False),
        5: ("unknown_symbol", 1, False),
        6: ("ok", 1, False),
        7: ("ok", 1, True),
        8: ("unparsable", 0, False),
    }


def test_candle_history_latest_fetch_wins_and_is_order_free(spark):
    def body(close):
        return f'[[1700000000000,"1","1","1","{close}","1",1700003599999,"1",1,"1","1","0"]]'

    rows = [(1, "BTCUSDT", "1h", 100, T0, 200, body(1)), (3, "BTCUSDT", "1h", 100, T0 + timedelta(hours=1), 200, body(3)),
            (2, "BTCUSDT", "1h", 100, T0 + timedelta(hours=1), 200, body(2))]
    p = payloads(spark, rows)
    h1 = klines.candle_ingest(p, coins(spark)).collect()
    h2 = klines.candle_ingest(p.orderBy(F.desc("payload_id")).repartition(3), coins(spark)).collect()
    assert len(h1) == 1 and h1[0].close == 3.0 and h1[0].payload_id == 3
    assert [tuple(r) for r in h1] == [tuple(r) for r in h2]


def test_asset_catalog_positions_and_override(spark):
    cat = catalog_src.asset_catalog(coins(spark))
    assert cat.count() == 2 * 3 + 2 * 4
    sol = cat.where("asset = 'solana' and subreddit_pos = 2 and term_pos = 4").first()
    assert (sol.subreddit, sol.search_term) == ("solana", "sol szn")
    one = catalog_src.asset_catalog(coins(spark), "Bitcoin")
    assert one.select("subreddit", "subreddit_pos").distinct().collect() == [("Bitcoin", 1)]


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id string, subreddit string, title string, body string, created_at timestamp, num_comments bigint")


def test_union_dedup_first_search_wins(spark):
    # Made-up forum posts for the test.
    rows = [
        ("p1", "CoinCommons", "btc and sol szn", None, T0, 1),
        ("p2", "solana", "a solution", "nothing", T0, 2),
        ("p3", "Bitcoin", "$BTC pump", "bitcoin", T0, 3),
        ("p4", "Other", "btc", None, T0, 4),
    ]
    got = {(r.asset, r.post_id): (r.subreddit, r.search_term) for r in search.union_dedup_posts(_posts(spark, rows), catalog_src.asset_catalog(coins(spark))).collect()}
    assert got == {
        ("bitcoin", "p1"): ("CoinCommons", "btc"),
        ("solana", "p1"): ("CoinCommons", "sol"),
        ("bitcoin", "p3"): ("Bitcoin", "bitcoin"),
    }
    cross = search.cross_asset_posts(_posts(spark, rows), catalog_src.asset_catalog(coins(spark))).collect()
    assert [(r.post_id, r.assets, r.asset_count) for r in cross] == [("p1", ["bitcoin", "solana"], 2)]


def test_hours_average_scored_posts_and_count_all(spark):
    # Hour 3 of asset m: scores 1, 1, -1 and a failed one; confidences 0.9 and 0.5 only. Hour 7: one failed post. Asset n: one post.
    told = [("m", 3, 1, 0.9), ("m", 3, 1, None), ("m", 3, -1, 0.5), ("m", 3, None, None), ("m", 7, None, None), ("n", 7, -1, 0.25)]
    rows = [(a, f"post {i}", T0 + timedelta(hours=h), s, c) for i, (a, h, s, c) in enumerate(told)]
    scored = spark.createDataFrame(rows, "asset string, post_id string, hour timestamp, sentiment_score int, confidence double")
    by_hour = hourly.hourly_sentiment(scored)
    series = [(a, T0 + timedelta(hours=h), 1.0) for a in "mn" for h in (3, 5, 7)]
    candles = spark.createDataFrame(series, "asset string, hour timestamp, close double")
    merged = hourly.merge_market_sentiment(candles, by_hour).orderBy("asset", "hour").collect()
    got = [(r.average_sentiment, r.mentions, r.average_confidence) for r in merged]
    assert got == [(pytest.approx(1 / 3), 4, pytest.approx(0.7)), (0, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0), (-1, 1, 0.25)]


def _series(spark, closes, sentiments=None, mentions=None):
    n = len(closes)
    sentiments = sentiments or [0.0] * n
    mentions = mentions or [1] * n
    return spark.createDataFrame(
        [("x", h, c, s, m) for h, c, s, m in zip(hours(n), closes, sentiments, mentions)],
        "asset string, hour timestamp, close double, average_sentiment double, mentions bigint",
    )


def test_forward_return_horizons_and_bad_bases(spark):
    df = _series(spark, [80.0, 100.0, 90.0, 99.0])
    r1 = [r.forward_return for r in backtest.forward_return(df, 1).orderBy("hour").collect()]
    assert [round(x, 6) if x is not None else None for x in r1] == [0.25, -0.1, 0.1, None]
    r2 = [r.forward_return for r in backtest.forward_return(df, 2).orderBy("hour").collect()]
    assert [round(x, 6) if x is not None else None for x in r2] == [0.125, -0.01, None, None]
    bad = _series(spark, [0.0, 1.0, float("nan"), 2.0, None, 3.0])
    got = [r.forward_return for r in backtest.forward_return(bad, 1).orderBy("hour").collect()]
    assert got == [None, None, None, None, None, None]


def test_predictiveness_perfect_inverse_constant(spark):
    # Returns 1/4, -1/10, 1/10 and -1/3: their mean is -1/48, and their signs' mean is 0.
    closes = [80.0, 100.0, 90.0, 99.0, 66.0]
    expected = (1 / 4 + 1 / 10 + 1 / 10 + 1 / 3) / math.sqrt(4 * (1 / 16 + 1 / 100 + 1 / 100 + 1 / 9 - 4 / 48**2))
    base = _series(spark, closes, mentions=[1, 1, 1, 1, 0])
    ret = backtest.forward_return(base, 1)
    ret = ret.withColumn("up", F.when(F.col("forward_return") > 0, 1.0).when(F.col("forward_return") < 0, -1.0))
    ret = ret.withColumn("down", -F.col("up")).withColumn("flat", F.lit(0.0))
    card = {r.source: r for r in backtest.predictiveness(ret, {"up": "up", "down": "down", "flat": "flat", "finbert_baseline": "average_sentiment"}).collect()}
    assert math.isclose(card["up"].correlation, expected, rel_tol=1e-9) and card["up"].hit_rate == 1.0 and card["up"].sample_size == 4
    assert math.isclose(card["down"].correlation, -expected, rel_tol=1e-9) and card["down"].hit_rate == 0.0
    assert card["flat"].correlation is None and card["flat"].hit_rate is None and card["flat"].sample_size == 4
    ranked = backtest.rank_sources(backtest.predictiveness(ret, {"up": "up", "down": "down", "flat": "flat"})).orderBy("rank").collect()
    assert [r.source for r in ranked] == ["up", "down", "flat"]


def test_predictiveness_keeps_sources_without_pairs(spark):
    ret = backtest.forward_return(_series(spark, [1.0, 2.0, 3.0], mentions=[0, 0, 0]), 1)
    rows = backtest.min_mentions_sweep(ret, [1, 2]).collect()
    assert sorted((r.min_mentions, r.sample_size, r.correlation) for r in rows) == [(1, 0, None), (2, 0, None)]


def test_price_divergence_flags(spark):
    closes = [50.0] * 6 + [44.0, 40.0]
    for sent, expected in ((0.6, True), (0.05, False)):
        df = signals.price_divergence(_series(spark, closes, [0.0] * 7 + [sent]))
        rows = df.orderBy("hour").collect()
        assert [r.price_trend is None for r in rows[:6]] == [True] * 6
        assert math.isclose(rows[6].price_trend, -0.12) and math.isclose(rows[7].price_trend, -0.2)
        assert rows[7].sentiment_price_divergence is expected
        assert all(r.sentiment_price_divergence is False for r in rows[:7])


def test_burst_is_measured_against_its_own_window(spark):
    # Window of four. 1, 3, 1, 7: mean 3, squared deviations 24, so 7 stands 4 / sqrt(8) above. 3, 1, 7, 3: 3 lies below the mean.
    rows = signals.volume_bursts(_series(spark, [1.0] * 5, mentions=[1, 3, 1, 7, 3]), window=4, z_threshold=1.4).orderBy("hour").collect()
    assert [r.volume_burst for r in rows] == [False, False, False, True, False]
    assert [r.mentions_zscore for r in rows[:3]] == [None] * 3 and rows[3].mentions_zscore == pytest.approx(math.sqrt(2))
    assert rows[4].mentions_zscore < 0


def test_timing_bins_count_each_post_once_per_asset(spark):
    # Bins of a quarter of an hour. p2 comes twice; p3 counts for both assets; p5 opens the next bin.
    told = [("m", "p2", 31), ("m", "p1", 44), ("m", "p2", 31), ("m", "p3", 30), ("n", "p3", 30), ("n", "p4", 46), ("m", "p5", 45)]
    members = spark.createDataFrame([(a, p, T0 + timedelta(minutes=m)) for a, p, m in told], "asset string, post_id string, created_at timestamp")
    (found,) = signals.coordinated_timing(members, window_minutes=15, min_posts=3).collect()
    assert (found.asset, found.post_count, found.post_ids) == ("m", 3, ["p1", "p2", "p3"])
    assert found.bin_start.astimezone(timezone.utc) == T0 + timedelta(minutes=30)


def test_history_takes_whole_hours_from_the_latest_write(spark):
    # Made-up snapshots of one asset: w1 and w2 written at noon on different days, w2b at the time of w2 under a larger key.
    key = "sentiment/quillon/dt=2024-05-0{}/{}_2024050{}T120000Z.csv".format
    w1, w2, w2b = key(1, "quillon", 1), key(2, "quillon", 2), key(2, "quillon_b", 2)
    four, five = "2024-05-01 04:00:00-04:00", "2024-05-01 09:00:00+00:00"  # 8 and 9 o'clock UTC
    rows = [(w2, four, 3.5, None, 2.0, None), (w1, four, 3.0, 0.25, 1.0, 9.0)]
    rows += [(w2, five, float("nan"), 1.0, 1.0, None), (w2b, five, 4.0, -1.0, 5.0, None), (w1, "no time", 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "snapshot_key string, hour string, close double, average_sentiment double, mentions double, volume double")
    parsed = history.parse_snapshot_rows(df)
    told = lambda df: [(r.snapshot_key, r.close, r.average_sentiment, r.mentions, r.volume) for r in df.orderBy("hour").collect()]
    compact = history.compact_history(parsed)
    # The sentiment and volume that the newer snapshot lacks aren't filled from the older one.
    assert told(compact) == [(w2, 3.5, None, 2, None), (w2b, 4.0, -1.0, 5, None)]
    assert told(history.compact_history(compact.withColumn("written_at", F.lit(None).cast("timestamp")))) == told(compact)
    revised = history.snapshot_revisions(parsed.where("hour is not null")).orderBy("hour").collect()
    assert [(r.first_key, r.last_key, r.first_close, r.last_close) for r in revised] == [(w1, w2, 3.0, 3.5), (w2, w2b, None, 4.0)]


def test_persona_reply_validation_and_divergence(spark):
    keys = ["bull", "bear", "quant"]
    t = T0
    # Made-up model replies for the test, including truncated and malformed JSON.
    rows = [
        ("p1", "bull", "succeeded", '{"sentiment": "positive", "reasoning": "up"}', t),
        ("p1", "bear", "errored", None, t),
        ("p1", "bear", "succeeded", '{"sentiment": "negative", "reasoning": "down"}', t + timedelta(minutes=1)),
        ("p1", "quant", "succeeded", '{"sentiment": "neutral", "reasoning": "flat"}', t),
        ("p2", "bull", "succeeded", '{"sentiment": "Positive", "reasoning": "x"}', t),
        ("p2", "bear", "succeeded", '{"sentiment": "bullish", "reasoning": "x"}', t),
        ("p2", "quant", "succeeded", '{"sentiment": "neutral"}', t),
        ("p3", "bull", "succeeded", '{"sentiment": "positive", "reasoning": 5}', t),
        ("p3", "bear", "succeeded", '{"sentiment": "negative", "reasoning": "trunc', t),
    ]
    df = spark.createDataFrame(rows, "post_id string, persona_key string, status string, reply string, replied_at timestamp")
    wide = {r.post_id: r for r in replies.persona_reply_ingest(df, keys).collect()}
    assert (wide["p1"].bull_score, wide["p1"].bear_score, wide["p1"].quant_score, wide["p1"].persona_divergence) == (1, -1, 0, 2)
    assert wide["p1"].bear_reasoning == "down"
    assert (wide["p2"].bull_score, wide["p2"].bear_score, wide["p2"].quant_score, wide["p2"].persona_divergence) == (None, None, None, None)
    assert wide["p3"].bull_score is None and wide["p3"].quant_sentiment is None
    personas = spark.createDataFrame([(k, i + 1, "x") for i, k in enumerate(keys)], "persona_key string, position int, system_prompt string")
    rep = {r.persona_key: r for r in replies.reply_failure_report(df, personas).collect()}
    assert (rep["bear"].replies, rep["bear"].errored, rep["bear"].invalid, rep["bear"].retried_posts) == (4, 1, 2, 1)
    assert (rep["quant"].missing_posts, rep["quant"].null_scores) == (1, 2)
    single = replies.divergence([F.lit(1)])
    assert spark.range(1).select(single).first()[0] == 0


def test_post_ingest_latest_landing_and_counts(spark):
    rows = [
        ("p1", "s", "t", "old", 1, 1704110400.0, "/r/s/comments/p1/", "u", T0),
        ("p1", "s", "t", "new", 5, 1704110400.0, "/r/s/comments/p1/", "u", T0 + timedelta(days=1)),
        ("p1", "s", "t", "new", 5, 1704110400.0, "/r/s/comments/p1/", "u", T0 + timedelta(days=1)),
        (None, "s", "t", "x", 1, 1704110400.0, "/r/s/comments/x/", "u", T0),
    ]
    raw = spark.createDataFrame(rows, "id string, subreddit string, title string, selftext string, num_comments bigint, created_utc double, permalink string, url string, fetched_at timestamp")
    valid, bad = posts.split_valid_posts(raw)
    assert bad.count() == 1
    got = posts.ingest_posts(valid).collect()
    assert len(got) == 1 and (got[0].body, got[0].num_comments, got[0].landings) == ("new", 5, 3)
    assert got[0].reddit_url == "https://reddit.com/r/s/comments/p1/"
    # Merging a later batch widens the landing range and adds counts.
    merged = posts.upsert_posts(posts.ingest_posts(valid.limit(1)), posts.ingest_posts(valid.orderBy("fetched_at").offset(1))).first()
    assert merged.landings == 3


def test_combined_keeps_candle_count_and_asset_isolation(spark):
    candles = spark.createDataFrame([(a, h, 1.0) for a in ("x", "y") for h in hours(3)], "asset string, hour timestamp, close double")
    scored = spark.createDataFrame([("x", "p", T0, T0, 1, 0.9)], "asset string, post_id string, created_at timestamp, hour timestamp, sentiment_score int, confidence double")
    out = combined_table(candles, scored)
    assert out.count() == 6
    assert out.where("asset = 'y'").agg(F.sum("mentions")).first()[0] == 0


def test_search_posts_without_limit_ranks_every_match(spark):
    rows = [(f"p{i}", "CoinCommons", "btc news", None, T0 + timedelta(minutes=i % 5), i) for i in range(40)]
    p = _posts(spark, rows)
    cat = catalog_src.asset_catalog(coins(spark))
    limited = {r.post_id: r.rank for r in search.search_posts(p, cat, None, 10, None).collect()}
    full = {r.post_id: r.rank for r in search.search_posts(p, cat, None, None, None).collect()}
    assert len(limited) == 10 and len(full) == 40
    assert sorted(full.values()) == list(range(1, 41))
    assert all(full[k] == v for k, v in limited.items())


def test_returns_span_candle_gaps_and_flat_windows_give_no_burst(spark):
    # Hours 0, 1 and 5: the one-row-ahead return from hour 1 spans the gap.
    hs = [T0, T0 + timedelta(hours=1), T0 + timedelta(hours=5)]
    df = spark.createDataFrame([("x", h, c, 0.0, 1) for h, c in zip(hs, [100.0, 110.0, 121.0])],
                               "asset string, hour timestamp, close double, average_sentiment double, mentions bigint")
    r = [row.forward_return for row in backtest.forward_return(df, 1).orderBy("hour").collect()]
    assert math.isclose(r[1], 0.1) and r[2] is None
    flat = signals.volume_bursts(_series(spark, [1.0] * 30, mentions=[3] * 30)).collect()
    assert all(row.mentions_zscore is None and row.volume_burst is False for row in flat)


def test_timing_bins_are_epoch_aligned(spark):
    members = spark.createDataFrame(
        [("x", p, T0 + timedelta(minutes=m)) for p, m in (("a", 8), ("b", 9), ("c", 10))],
        "asset string, post_id string, created_at timestamp",
    )
    # 12:08 and 12:09 fall in the 12:00 bin, 12:10 in the next: no bin reaches three posts.
    assert signals.coordinated_timing(members).count() == 0


def test_hour_whose_posts_all_failed_counts_mentions_and_fills_zero(spark):
    scored = spark.createDataFrame(
        [("x", "a", T0, T0, None, None), ("x", "b", T0, T0, None, None)],
        "asset string, post_id string, created_at timestamp, hour timestamp, sentiment_score int, confidence double",
    )
    h = hourly.hourly_sentiment(scored).first()
    assert h.mentions == 2 and h.average_sentiment is None and h.average_confidence is None
    candles = spark.createDataFrame([("x", T0, 1.0)], "asset string, hour timestamp, close double")
    m = hourly.merge_market_sentiment(candles, hourly.hourly_sentiment(scored)).first()
    assert (m.mentions, m.average_sentiment, m.average_confidence) == (2, 0.0, 0.0)


def test_fewer_than_two_pairs_give_null_measures(spark):
    ret = backtest.forward_return(_series(spark, [1.0, 2.0], [0.5, 0.5]), 1)
    card = backtest.predictiveness(ret, {"finbert_baseline": "average_sentiment"}).first()
    assert (card.correlation, card.hit_rate, card.sample_size) == (None, None, 1)


def test_run_options_narrow_inputs(spark):
    import os as _os

    from moodtide.plans.pipeline import Landed

    root = _os.path.join(_os.environ["TEST_DATA_DIR"], "sf0.01")
    full = Landed(spark, root)
    narrow = Landed(spark, root, assets=["zephyrium"], post_limit=5, as_of=datetime(2024, 12, 31, tzinfo=timezone.utc), market_limit=100)
    c = narrow.hourly_candles()
    assert {r.asset for r in c.select("asset").distinct().collect()} == {"zephyrium"} and c.count() == 100
    sp = narrow.scored_posts()
    assert sp.count() <= 5 * 2 * 5 and sp.where("created_at < timestamp'2024-12-01'").count() == 0
    assert full.scored_posts().where("asset = 'zephyrium'").count() >= sp.count()
    with pytest.raises(KeyError):
        Landed(spark, root, assets=["nosuchcoin"]).coins()
