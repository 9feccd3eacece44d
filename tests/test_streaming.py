"""Streaming jobs across several micro-batches, a stop and a restart, against the batch jobs."""

import os

from pyspark.sql import functions as F

from frame_compare import diff, spark_rows
from moodtide.plans import queries as q
from moodtide.sources.tables import read_table
from moodtide.streaming import jobs
from moodtide.streaming.incremental import Batch, HourlyState


def _stage(spark, src_root, dst_root):
    for n in ["coins", "personas"]:
        read_table(spark, src_root, n).coalesce(1).write.parquet(f"{dst_root}/{n}.parquet")


def test_post_stream_resumes_after_restart(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    landing = f"{scratch_dir}/landing"
    _stage(spark, src, landing)
    # Land the rows as four files, stream the first two, stop, land the rest, resume.
    raw = read_table(spark, src, "raw_posts").withColumn("_part", F.pmod(F.xxhash64("id", "fetched_at"), F.lit(4)))
    for i in range(2):
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/raw_posts/b{i}")
    state_dir = f"{scratch_dir}/state"
    jobs.post_stream_ingest(spark, landing, state_dir)
    for i in range(2, 4):
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/raw_posts/b{i}")
    final = jobs.post_stream_ingest(spark, landing, state_dir)
    expected = q.post_ingest(spark, src).select(*jobs.POST_STREAM_COLUMNS)
    assert not diff(spark_rows(final), spark_rows(expected))


def test_hourly_upsert_any_batch_split_equals_batch_run(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    coins = read_table(spark, src, "coins")
    state = HourlyState(spark, f"{scratch_dir}/upsert", coins)
    tables = {n: read_table(spark, src, n) for n in ["kline_payloads", "raw_posts", "classifier_outputs"]}
    # Three batches cut by a hash, newest-landed slices not necessarily last.
    for v in range(3):
        part = {n: df.where(F.pmod(F.xxhash64(*df.columns[:2]), F.lit(3)) == (2 - v)) for n, df in tables.items()}
        state.apply(Batch(payloads=part["kline_payloads"], raw_posts=part["raw_posts"], classifier_outputs=part["classifier_outputs"]), v)
    got = state.combined.read().select("asset", "hour", "close", "average_sentiment", "mentions", "average_confidence")
    expected = q.merge_market_sentiment(spark, src).select("asset", "hour", "close", "average_sentiment", "mentions", "average_confidence")
    assert not diff(spark_rows(got), spark_rows(expected))
    # Replaying the last batch rewrites its own version and changes nothing.
    part = {n: df.where(F.pmod(F.xxhash64(*df.columns[:2]), F.lit(3)) == 0) for n, df in tables.items()}
    state.apply(Batch(payloads=part["kline_payloads"], raw_posts=part["raw_posts"], classifier_outputs=part["classifier_outputs"]), 2)
    again = state.combined.read().select("asset", "hour", "close", "average_sentiment", "mentions", "average_confidence")
    assert not diff(spark_rows(again), spark_rows(expected))


def test_timing_and_persona_streams_equal_batch(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    assert not diff(spark_rows(jobs.coordinated_timing_stream(spark, src)), spark_rows(q.coordinated_timing(spark, src)))
    assert not diff(spark_rows(jobs.hourly_personas_stream(spark, src)), spark_rows(q.hourly_personas(spark, src)))
    cs = jobs.candle_stream_ingest(spark, src)
    assert not diff(spark_rows(cs), spark_rows(q.candle_ingest(spark, src).select(*cs.columns)))
    mb = jobs.mention_burst_stream(spark, src)
    assert not diff(spark_rows(mb), spark_rows(q.volume_bursts(spark, src)))


def test_a_batch_rewrites_only_the_partitions_it_touches(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    state = HourlyState(spark, f"{scratch_dir}/parts", read_table(spark, src, "coins"))
    raw = read_table(spark, src, "raw_posts")
    state.apply(Batch(raw_posts=raw), 0, ())

    def files():
        out = {}
        for d in os.listdir(f"{scratch_dir}/parts/posts"):
            if d.startswith("day="):
                out[d] = sorted(os.listdir(f"{scratch_dir}/parts/posts/{d}"))
        return out

    before = files()
    one_day = raw.withColumn("d", F.to_date(F.timestamp_seconds("created_utc"))).orderBy("d").first()["d"]
    later = raw.where(F.to_date(F.timestamp_seconds("created_utc")) == F.lit(one_day)).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    )
    state.apply(Batch(raw_posts=later), 1, ())
    after = files()
    changed = {d for d in after if after[d] != before.get(d)}
    assert changed == {f"day={one_day}"}
    landings = state.posts.read().where(F.to_date("created_at") == F.lit(one_day)).agg(F.sum("landings")).first()[0]
    assert landings == 2 * raw.where(F.to_date(F.timestamp_seconds("created_utc")) == F.lit(one_day)).count()
