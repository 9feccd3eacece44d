from datetime import datetime, timezone

from pyspark.sql import functions as F

from moodtide.functions import columns as C


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_hour_floor_keeps_repeated_dst_hour_distinct(spark):
    # 05:30 and 06:30 UTC on 2024-11-03 are both 01:30 wall-clock time in New York.
    df = spark.createDataFrame([(_utc(2024, 11, 3, 5, 30),), (_utc(2024, 11, 3, 6, 30),)], "ts timestamp")
    hours = sorted(r[0] for r in df.select(F.unix_micros(C.floor_to_hour("ts")).alias("h")).collect())
    assert hours[0] != hours[1]
    assert hours == [int(_utc(2024, 11, 3, 5).timestamp() * 1e6), int(_utc(2024, 11, 3, 6).timestamp() * 1e6)]


def test_hour_floor_half_hour_zone(spark):
    # Kolkata is UTC+05:30, so its whole hours fall on half past in UTC.
    df = spark.createDataFrame([(_utc(2024, 3, 1, 10, 10),)], "ts timestamp")
    h = df.select(F.unix_micros(C.floor_to_hour("ts", "Asia/Kolkata"))).first()[0]
    assert h == int(_utc(2024, 3, 1, 9, 30).timestamp() * 1e6)


def test_hour_label_twelve_hour_clock(spark):
    df = spark.createDataFrame([(_utc(2024, 1, 1, 18, 0),)], "ts timestamp")
    assert df.select(C.hour_label("ts")).first()[0] == "2024-01-01 01:00 PM"


def test_compose_text_keeps_trailing_space(spark):
    df = spark.createDataFrame([("Wallets grow", None), ("a", ""), (None, " b ")], "title string, body string")
    got = [r[0] for r in df.select(C.compose_text()).collect()]
    assert got == ["Wallets grow ", "a ", "  b "]


def test_label_to_score_ignores_case_only(spark):
    df = spark.createDataFrame([("Positive",), ("NEGATIVE",), ("neutral",), ("LABEL_2",), (None,), (" positive",)], "l string")
    assert [r[0] for r in df.select(C.label_to_score("l")).collect()] == [1, -1, 0, None, None, None]
    exact = [r[0] for r in df.select(C.label_to_score("l", lower=False)).collect()]
    assert exact == [None, None, 0, None, None, None]


def test_search_matches_whole_tokens_and_phrases(spark):
    df = spark.createDataFrame(
        [("sol to the moon", "sol"), ("a solution", "sol"), ("buy $SOL now", "$sol"), ("SOL szn!", "sol szn"), ("sol-szn", "sol szn")],
        "title string, term string",
    )
    got = [r[0] for r in df.select(C.search_text("title", F.lit(None)).contains(C.search_term_pattern("term"))).collect()]
    assert got == [True, False, True, True, True]


def test_safe_ratio_null_for_zero_nan_null(spark):
    df = spark.createDataFrame([(110.0, 100.0), (1.0, 0.0), (float("nan"), 1.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(C.safe_ratio_minus_one("a", "b")).collect()]
    assert abs(got[0] - 0.1) < 1e-12 and got[1:] == [None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(_utc(2024, 1, 1, 2, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(df.select(C.utc_date("ts")).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
