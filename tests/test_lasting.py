"""Tables that outlast a run, and runs that score posts themselves."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from frame_compare import diff, spark_rows
from moodtide.operators.scoring import KeywordClassifier
from moodtide.plans import queries as q
from moodtide.plans import runs
from moodtide.plans.pipeline import Landed
from moodtide.plans.self_scoring import PostScorer, score_table
from moodtide.sources import klines, posts
from moodtide.sources.tables import RAW_POSTS

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def landing(post, hour, comments=0, title="t"):
    return (post, "forum", title, "b", comments, T0.timestamp(), f"/r/forum/comments/{post}/", "u", T0 + timedelta(hours=hour))


def test_posts_count_each_landing_once_however_often_it_comes(spark, scratch_dir):
    table = posts.PostTable(spark, scratch_dir)
    assert table.read().count() == 0
    # Post a lands three times, once as an exact repeat; post b once.
    first = [landing("a", 1), landing("a", 2, 5), landing("a", 2, 5), landing("b", 1)]
    told = lambda: sorted((r.post_id, r.landings, r.num_comments, r.first_fetched_at, r.fetched_at) for r in table.read().collect())
    at = lambda h: (T0 + timedelta(hours=h)).astimezone().replace(tzinfo=None)
    table.apply("monday", spark.createDataFrame(first, RAW_POSTS))
    after_first = told()
    assert [r[:3] for r in after_first] == [("a", 3, 5), ("b", 1, 0)]
    table.apply("monday", spark.createDataFrame(first, RAW_POSTS))
    table.apply("monday again, under another name", spark.createDataFrame(first, RAW_POSTS))
    assert told() == after_first
    # A later batch holds all of this, a late row of a and a new landing of b.
    table.apply("tuesday", spark.createDataFrame([*first, landing("a", 0, 1), landing("b", 9, 7)], RAW_POSTS))
    assert told() == [("a", 4, 5, at(0), at(2)), ("b", 2, 7, at(1), at(9))]
    table.posts.compact()
    table.landings.compact()
    assert [r[:3] for r in told()] == [("a", 4, 5), ("b", 2, 7)]
    assert not table.posts.apply("monday", spark.createDataFrame([], table.posts.schema))
    assert len(table.posts._live()) == 1


def test_candle_history_is_the_same_in_one_batch_or_several(spark, data_dir, scratch_dir):
    l = Landed(spark, os.path.join(data_dir, "sf0.001"))
    candles = klines.candle_ingest(l.table("kline_payloads"), l.table("coins"))
    table = klines.candle_table(spark, f"{scratch_dir}/candles")
    table.apply("late", candles.where("payload_id % 2 = 0"))
    table.apply("all", candles)
    table.apply("early", candles.where("payload_id % 3 = 0"))
    assert not diff(spark_rows(table.read()), spark_rows(candles))
    assert any(name.startswith("asset=") for _, folders, _ in os.walk(f"{scratch_dir}/candles/data") for name in folders)


def noting_classifier(folder):
    """Factory of a classifier that notes every text it is asked about, one file each, and fails on unreadable ones."""

    def factory():
        answer = KeywordClassifier()

        def classify(texts):
            if len(texts) > 1:
                raise ValueError("one at a time, so that every call is noted")
            with open(os.path.join(folder, os.urandom(8).hex()), "w") as f:
                f.write(texts[0])
            if "unreadable" in texts[0]:
                raise ValueError("made up for the test")
            return answer(texts)

        return classify

    factory.cache_key = None
    return factory


def small_run(spark, root):
    """Made-up posts of two assets and one candle hour, landed under ``root``."""
    coins = [("one", "ONE", "ONEUSDT", ["one"], ["forum"]), ("two", "TWO", "TWOUSDT", ["two"], ["forum"])]
    spark.createDataFrame(coins, "asset string, symbol string, trading_pair string, search_terms array<string>, subreddits array<string>").write.parquet(f"{root}/coins.parquet")
    told = {"scored": "one", "both": "one and two with luck", "fails": "two unreadable", "failed": "one of none", "nobody": "three"}
    landed = [landing(p, h, title=t) for p, t in told.items() for h in (1, 2)]
    spark.createDataFrame(landed, RAW_POSTS).write.parquet(f"{root}/raw_posts.parquet")
    outputs = [("scored", "m", "Negative", 0.9, None, T0), ("failed", "m", None, None, "timeout", T0)]
    spark.createDataFrame(outputs, "post_id string, model string, label string, confidence double, error string, scored_at timestamp").write.parquet(f"{root}/classifier_outputs.parquet")
    ms = int(T0.timestamp() * 1000)
    body = f'[[{ms},"1","1","1","2","1",{ms + 3599999},"1",1,"1","1","0"]]'
    payloads = [(i, f"{c}USDT", "1h", 100, T0, 200, body) for i, c in enumerate(["ONE", "TWO"])]
    spark.createDataFrame(payloads, "payload_id long, symbol string, interval string, row_limit int, fetched_at timestamp, status_code int, body string").write.parquet(f"{root}/kline_payloads.parquet")


def test_a_run_scores_each_unscored_post_once_and_remembers(spark, scratch_dir):
    root, notes = f"{scratch_dir}/landed", f"{scratch_dir}/notes"
    os.mkdir(notes)
    small_run(spark, root)
    store = score_table(spark, f"{scratch_dir}/scores")

    def run(name):
        res = runs.default_run(Landed(spark, root), f"{scratch_dir}/{name}", T0, snapshot=False, export=False, scorer=PostScorer(store, noting_classifier(notes)))
        return {r.asset: (r.average_sentiment, r.mentions, r.newly_scored) for r in res.combined.collect()}

    calls = lambda: sorted(open(os.path.join(notes, n)).read() for n in os.listdir(notes))
    # One: -1 landed, +1 and -1 scored now. Two: +1 scored now, one failed call.
    assert run("first") == {"one": (pytest.approx(-1 / 3), 3, 2), "two": (1.0, 2, 1)}
    assert calls() == ["one and two with luck b", "one of none b", "two unreadable b"]
    # Only the failed call is tried again.
    assert run("second") == {"one": (pytest.approx(-1 / 3), 3, 0), "two": (1.0, 2, 0)}
    assert calls() == ["one and two with luck b", "one of none b", "two unreadable b", "two unreadable b"]


def test_self_scoring_keeps_hours_and_mentions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plain = q.merge_market_sentiment(spark, root).select("asset", "hour", "close", "mentions")
    own = q.self_scoring_run(spark, root)
    assert not diff(spark_rows(own.select(*plain.columns)), spark_rows(plain))
    assert own.agg(F.sum("newly_scored")).first()[0] > 0


KEY = "sentiment/{}/dt=2024-03-0{}/{}_2024030{}T000000Z.csv"


def stored(asset, day):
    return KEY.format(asset, day, asset, day)


def test_history_from_files_of_any_layout(spark, scratch_dir):
    from moodtide.sources import snapshots

    root = f"{scratch_dir}/history"
    assert runs.stored_history_report(spark, root).count() == 0
    # Made-up snapshots: the older one of asset a lacks volumes; its second hour is revised by the newer one.
    hour = lambda h: f"2024-03-01 0{h}:00:00-05:00"
    rows = [(stored("a", 1), hour(0), 10.0, None, 0.5, 1.0, None), (stored("a", 1), hour(1), 99.0, None, 0.1, 2.0, None)]
    rows += [(stored("a", 2), hour(1), 11.0, 3.0, -0.5, 1.0, 'say "hi", twice'), (stored("a", 2), hour(2), 12.1, None, 0.0, 0.0, "")]
    names = "snapshot_key string, hour string, close double, volume double, average_sentiment double, mentions double, ignore string"
    written = snapshots.restore_snapshots(spark.createDataFrame(rows, names), root)
    assert sorted(map(tuple, written.collect())) == [(stored("a", 1), 2), (stored("a", 2), 2)]
    with open(f"{root}/{stored('a', 1)}") as f:
        assert sorted(f.read().splitlines()) == sorted(["hour,close,average_sentiment,mentions", f"{hour(0)},10.0,0.5,1.0", f"{hour(1)},99.0,0.1,2.0"])
    texts = {r.hour: r.ignore for r in snapshots.read_snapshot_files(spark, root).where("volume = '3.0'").collect()}
    assert texts == {hour(1): 'say "hi", twice'}

    # Files by other writers: other column order, a column of unknown name; one without hours, one outside the layout.
    def put(path, text):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as f:
            f.write(text)

    put(stored("b", 1), f"mood,mentions,hour,average_sentiment,close\nx,3,{hour(5)},1,7\n")
    put(stored("c", 1), "open,close\n1,2\n")
    put("notes/readme.csv", f"hour,close\n{hour(0)},1\n")
    report = {r.asset: r.asDict() for r in runs.stored_history_report(spark, root).collect()}
    counts = lambda r: [r[c] for c in ("files", "stored_rows", "total_hours", "hours_with_mentions", "sample_size", "divergence_hours", "burst_hours")]
    assert {a: counts(r) for a, r in report.items()} == {"a": [2, 4, 3, 2, 2, 0, 0], "b": [1, 1, 1, 1, 0, 0, 0], "c": [1, 0, 0, 0, 0, 0, 0]}
    # Both returns are 10 %: scores 0.5 and -0.5, so one of two directions is right.
    assert report["a"]["hit_rate"] == 0.5
    problems = {r.snapshot_key.split("history/")[-1]: r.problem for r in snapshots.unreadable_snapshots(spark, root).collect()}
    assert problems == {stored("c", 1): "no column named hour", "notes/readme.csv": "not stored under a snapshot key"}
    # Stored keys stay as they are.
    assert snapshots.restore_snapshots(spark.createDataFrame([(stored("a", 1), hour(3), 1.0, None, 0.0, 0.0, None)], names), root).count() == 0
    assert runs.stored_history_report(spark, root).where("asset = 'a'").first().stored_rows == 4


def test_nothing_landed_gives_an_empty_history(spark, scratch_dir):
    for job in (q.history_backtest, q.compact_history, q.stored_history_backtest):
        assert job(spark, f"{scratch_dir}/none").count() == 0


def test_a_run_asks_only_missing_personas(spark, scratch_dir):
    from moodtide.plans.self_scoring import PanelScorer, reply_table
    from moodtide.sources.replies import persona_reply_ingest
    from moodtide.sources.tables import PERSONA_REPLIES

    notes = f"{scratch_dir}/notes"
    os.mkdir(notes)

    def client():
        def ask(place, prompt, text):
            with open(os.path.join(notes, os.urandom(8).hex()), "w") as f:
                f.write(f"{place} {prompt.split()[0]} {text}")
            if "broken" in text:
                raise TimeoutError("made up for the test")
            return '{"sentiment": "negative", "reasoning": "made up"}' if place else '{"sentiment": "bullish"}'

        return ask

    client.cache_key = None
    # Made-up posts; the first one counts for two assets. Persona k0 answers in an unknown way, k1 in a valid one.
    posts_of_run = spark.createDataFrame([("p", "one", ""), ("p", "one", ""), ("q", "broken", None)], "post_id string, title string, body string")
    good = '{"sentiment": "positive", "reasoning": "made up"}'
    landed = spark.createDataFrame([("p", "k0", "succeeded", good, T0), ("q", "k1", "errored", None, T0)], PERSONA_REPLIES)
    scorer = PanelScorer(reply_table(spark, f"{scratch_dir}/replies"), [("k0", "calm"), ("k1", "bold")], client)
    for run, calls in (("first", {"p": 1, "q": 2}), ("second", {"p": 0, "q": 2})):
        got = {r.post_id: r for r in scorer.judge(posts_of_run, persona_reply_ingest(landed, ["k0", "k1"]), f"{scratch_dir}/{run}").collect()}
        assert {p: r.new_calls for p, r in got.items()} == calls
        assert (got["p"].k0_score, got["p"].k1_score, got["p"].persona_divergence) == (1, -1, 2)
        assert (got["q"].k0_score, got["q"].k1_score, got["q"].persona_divergence) == (None, None, None)
    told = sorted(open(os.path.join(notes, n)).read() for n in os.listdir(notes))
    assert told == ["0 calm broken ", "0 calm broken ", "1 bold broken ", "1 bold broken ", "1 bold one "]
