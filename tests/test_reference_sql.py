"""Jobs checked value by value against their DuckDB reference SQL on the landed tables."""

import os

import pytest

from frame_compare import diff, duck_rows, duckdb_over, spark_rows
from moodtide.plans import queries as q
from moodtide.plans.reference_sql import REFERENCE_SQL
from moodtide.streaming import jobs

def job(name):
    """The job of that name in the query catalog."""
    from moodtide.streaming import jobs as stream_jobs

    return getattr(q, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, landed, name):
    root, con = landed
    df = job(name)(spark, root)
    cols = df.columns
    problems = diff(spark_rows(df, cols), duck_rows(con, REFERENCE_SQL[name], cols))
    assert not problems, problems


def test_upsert_and_streams_equal_batch(spark, landed):
    root, con = landed
    batch = spark_rows(q.hourly_sentiment(spark, root))
    assert not diff(spark_rows(jobs.hourly_sentiment_stream(spark, root)), batch)
    combined = q.hourly_sentiment_run(spark, root).select("asset", "hour", "close", "average_sentiment", "mentions", "average_confidence")
    assert not diff(spark_rows(jobs.hourly_history_upsert(spark, root)), spark_rows(combined))


@pytest.mark.parametrize("name", ["compact_history", "history_backtest", "history_signal_report", "snapshot_revisions", "classifier_label_audit"])
def test_history_jobs_match_at_larger_scale(spark, data_dir, name):
    # The larger tables hold NaN closes inside stored snapshots.
    root = os.path.join(data_dir, "sf0.1")
    con = duckdb_over(root)
    df = job(name)(spark, root)
    problems = diff(spark_rows(df, df.columns), duck_rows(con, REFERENCE_SQL[name], df.columns))
    assert not problems, problems
