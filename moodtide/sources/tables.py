"""Declared schemas of the landed tables and a reader that applies them.

Landed data is always read with a declared schema: a file whose columns drift
fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


COINS = _schema(
    ("asset", StringType()),
    ("symbol", StringType()),
    ("trading_pair", StringType()),
    ("search_terms", ArrayType(StringType())),
    ("subreddits", ArrayType(StringType())),
)

PERSONAS = _schema(
    ("persona_key", StringType()),
    ("position", IntegerType()),
    ("system_prompt", StringType()),
)

KLINE_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("symbol", StringType()),
    ("interval", StringType()),
    ("row_limit", IntegerType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

RAW_POSTS = _schema(
    ("id", StringType()),
    ("subreddit", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("num_comments", LongType()),
    ("created_utc", DoubleType()),
    ("permalink", StringType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
)

CLASSIFIER_OUTPUTS = _schema(
    ("post_id", StringType()),
    ("model", StringType()),
    ("label", StringType()),
    ("confidence", DoubleType()),
    ("error", StringType()),
    ("scored_at", TimestampType()),
)

PERSONA_REPLIES = _schema(
    ("post_id", StringType()),
    ("persona_key", StringType()),
    ("status", StringType()),
    ("reply", StringType()),
    ("replied_at", TimestampType()),
)

SENTIMENT_SNAPSHOTS = _schema(
    ("snapshot_key", StringType()),
    ("open_time", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("close_time", StringType()),
    ("quote_asset_volume", DoubleType()),
    ("number_of_trades", LongType()),
    ("taker_buy_base_volume", DoubleType()),
    ("taker_buy_quote_volume", DoubleType()),
    ("ignore", StringType()),
    ("hour", StringType()),
    ("average_sentiment", DoubleType()),
    ("mentions", DoubleType()),
    ("average_confidence", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "coins": COINS,
    "personas": PERSONAS,
    "kline_payloads": KLINE_PAYLOADS,
    "raw_posts": RAW_POSTS,
    "classifier_outputs": CLASSIFIER_OUTPUTS,
    "persona_replies": PERSONA_REPLIES,
    "sentiment_snapshots": SENTIMENT_SNAPSHOTS,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """:func:`read_table`, or no rows of the same columns where nothing has landed yet."""
    from moodtide.sources.paths import path_exists

    return read_table(spark, root, name) if path_exists(spark, table_path(root, name)) else spark.createDataFrame([], SCHEMAS[name])


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a file stream.

    ``root`` may hold the table as ``{name}.parquet`` (a file or a folder of
    files) or as a folder ``{name}/`` of landed Parquet files, nested or not;
    new files that land there are picked up by later micro-batches.
    """
    from moodtide.sources.paths import is_file, path_exists

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_file(spark, path):
        # A single landed file: stream its folder, restricted to that file name.
        folder, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(folder)
    # Landing folders are often nested (by date or by batch): look through them.
    reader = reader.option("recursiveFileLookup", "true")
    if path_exists(spark, path):
        return reader.parquet(path)
    return reader.parquet(f"{root.rstrip('/')}/{name}")
