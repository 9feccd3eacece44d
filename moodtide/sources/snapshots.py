"""Snapshot and export files: headed CSV per asset, written and read back by column name."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodtide.functions.columns import DEFAULT_TZ
from moodtide.sources.paths import path_exists

# Column order of a stored snapshot (the combined hourly table).
SNAPSHOT_COLUMNS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
    "hour",
    "average_sentiment",
    "mentions",
    "average_confidence",
]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def csv_write_options(tz: str = DEFAULT_TZ) -> dict[str, str]:
    """Writer options under which text and timestamps round-trip.

    Timestamps carry their UTC offset; edge spaces are kept (the writer trims
    them by default); null is written as nothing and an empty string as
    ``""`` so the two stay apart.
    """
    return {
        "header": "true",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": tz,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
    }


# Placeholder the reader substitutes for an unquoted empty field before it
# maps that placeholder to null; it never occurs in written data.
_NULL_MARK = "\u0000null\u0000"


def csv_read_options() -> dict[str, str]:
    """Reader options matching :func:`csv_write_options`.

    An unquoted empty field reads as null and a quoted ``""`` as the empty
    string (with ``nullValue`` left empty both would read as null).
    """
    return {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _NULL_MARK,
        "emptyValue": "",
    }


def snapshot_key(asset: str, written_at: datetime) -> str:
    """``sentiment/{asset}/dt={UTC date}/{asset}_{yyyyMMddTHHmmssZ}.csv`` for a write time."""
    w = written_at.astimezone(timezone.utc)
    return f"sentiment/{asset}/dt={w:%Y-%m-%d}/{asset}_{w:%Y%m%dT%H%M%SZ}.csv"


def _single_file_per_asset(df: DataFrame, staging: str, tz: str) -> None:
    # Every asset's rows go to one task so that it writes exactly one part file.
    (
        df.repartition("asset")
        .sortWithinPartitions("asset", "hour")
        .write.mode("errorifexists")
        .options(**csv_write_options(tz))
        .partitionBy("asset")
        .csv(staging)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_snapshot(combined: DataFrame, root: str, written_at: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Append one headed CSV file per asset under its dated snapshot key below ``root``.

    Earlier snapshots are never overwritten: a key that already exists is an
    error.  Rows of an asset are written by one task (an asset's combined
    table holds one row per hour) and the part file is then moved to its key.
    ``combined`` should be a written table (as the runs pass it): it is read
    once for the files and once for the row counts.  Returns (asset,
    snapshot_key, row_count).
    """
    spark = combined.sparkSession
    root = root.rstrip("/")
    stamp = written_at.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    staging = f"{root}/_staging_{stamp}"
    data = combined.select("asset", *SNAPSHOT_COLUMNS)
    _single_file_per_asset(data, staging, tz)
    fs, jvm = _fs(spark, staging)
    Path = jvm.org.apache.hadoop.fs.Path
    rows = []
    try:
        # Row counts per asset (one small aggregate over the input, which callers
        # pass as a written table, so this is a cheap scan rather than a recompute).
        counts = {r["asset"]: r["n"] for r in data.groupBy("asset").agg(F.count(F.lit(1)).alias("n")).collect()}
        moves = []
        for status in fs.listStatus(Path(staging)):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith("asset="):
                continue
            asset = _unescape_partition(name[len("asset="):])
            parts = [st.getPath() for st in fs.listStatus(status.getPath()) if st.getPath().getName().endswith(".csv")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file for {asset}, found {len(parts)}")
            key = snapshot_key(asset, written_at)
            target = Path(f"{root}/{key}")
            if fs.exists(target):
                raise FileExistsError(f"snapshot {key} already exists")
            moves.append((parts[0], target))
            rows.append((asset, key, int(counts.get(asset, 0))))
        for src, target in moves:
            fs.mkdirs(target.getParent())
            fs.rename(src, target)
    finally:
        # The staging folder was made above by this call, so it is removed here.
        fs.delete(Path(staging), True)
    return spark.createDataFrame(rows, "asset string, snapshot_key string, row_count bigint")


def restore_snapshots(rows: DataFrame, root: str) -> DataFrame:
    """Write landed snapshot rows back as files: one headed CSV below ``root`` at each row's ``snapshot_key``.

    Columns come in the order of ``rows``; a file lacks those that are null in
    all its rows, as older snapshots do.  A file is put together as one value,
    since a snapshot holds some hundred hours.  Keys that are stored already stay as
    they are.  Returns ``snapshot_key`` and ``row_count`` of the files written.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    names = [c for c in rows.columns if c != "snapshot_key"]
    text = {c: F.col(c).cast("string") for c in names}
    quoted = lambda v: F.when(v.rlike('[",\r\n]') | (v == ""), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
    files = rows.groupBy("snapshot_key").agg(
        F.collect_list(F.array(*[quoted(v) for v in text.values()])).alias("rows"),
        F.array(*[F.max(v.isNotNull()) for v in text.values()]).alias("used"),
        F.count(F.lit(1)).alias("row_count"),
    )
    line = lambda cells: F.array_join(F.filter(cells, lambda _, i: F.get("used", i)), ",", "")
    content = F.concat_ws("\n", line(F.array(*map(F.lit, names))), F.transform("rows", line))

    staging = f"{root}/_staging_{uuid.uuid4().hex}"
    files.select("snapshot_key", content.alias("value")).write.partitionBy("snapshot_key").text(staging)
    fs, jvm = _fs(spark, staging)
    Path = jvm.org.apache.hadoop.fs.Path

    def place(folder) -> str | None:
        name = folder.getPath().getName()
        if not name.startswith("snapshot_key="):
            return None
        key = _unescape_partition(name.removeprefix("snapshot_key="))
        parts = [f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {key}, found {len(parts)}")
        target = Path(f"{root}/{key}")
        if fs.exists(target):
            return None
        fs.mkdirs(target.getParent())
        return key if fs.rename(parts[0], target) else None

    try:
        with ThreadPoolExecutor(16) as pool:
            written = [(key,) for key in pool.map(place, fs.listStatus(Path(staging))) if key]
    finally:
        # The staging folder was made above by this call, so it is removed here.
        fs.delete(Path(staging), True)
    return spark.createDataFrame(written, "snapshot_key string").join(files.select("snapshot_key", "row_count"), "snapshot_key")


def _unescape_partition(value: str) -> str:
    from urllib.parse import unquote

    return unquote(value)


def export_csv(df: DataFrame, path: str, columns: list[str], tz: str = DEFAULT_TZ) -> DataFrame:
    """Write ``df`` as headed CSV partitioned by asset; returns (asset, path, row_count).

    Text is quoted so commas, quotes, newlines and edge spaces round-trip;
    timestamps keep their UTC offset.  ``df`` should be a written table: its rows
    are counted there, not in the files.
    """
    path = path.rstrip("/")
    out = df.select("asset", *columns)
    out.write.mode("errorifexists").options(**csv_write_options(tz)).partitionBy("asset").csv(path)
    return df.groupBy("asset").agg(F.count(F.lit(1)).alias("row_count")).select(
        "asset", F.concat(F.lit(f"{path}/asset="), F.col("asset")).alias("path"), F.col("row_count").cast("long")
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with its declared schema (plus ``asset``)."""
    fields = [f for f in schema.fields if f.name != "asset"]
    return (
        spark.read.options(**csv_read_options())
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(StructType(fields + [StructField("asset", StringType())]))
        .csv(path)
    )


def _snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every snapshot file below ``root`` by column name, and one row with ``problem`` per file without hours."""
    fields = ["snapshot_key", *SNAPSHOT_COLUMNS, "problem"]
    schema = StructType([StructField(c, StringType()) for c in fields])
    root = root.rstrip("/")
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)

    def rows_of(key: str, path: str, text: str) -> pd.DataFrame:
        if not key:
            return pd.DataFrame([{"snapshot_key": path, "problem": "not stored under a snapshot key"}])
        try:
            rows = csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline=""), skipinitialspace=False)
            if "hour" not in (rows.fieldnames or ()):
                return pd.DataFrame([{"snapshot_key": key, "problem": "no column named hour"}])
            return pd.DataFrame(list(rows)).assign(snapshot_key=key)
        except csv.Error as e:
            return pd.DataFrame([{"snapshot_key": key, "problem": f"not CSV: {e}"}])

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for key, path, text in zip(f.key, f.path, f.value, strict=True):
                found = rows_of(key, path, text)
                found = found.reindex(columns=fields).astype(object)
                yield found.where(found.notna() & ~found.isin(["", _NULL_MARK]), None)

    files = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root, wholetext=True)
    )
    return files.select(_key_of_path().alias("key"), F.col("_metadata.file_path").alias("path"), "value").mapInPandas(parsed, schema)


def _key_of_path() -> F.Column:
    """The snapshot key at the end of a file's path; empty for files stored elsewhere."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"(sentiment/[^/]+/dt=[^/]*/[^/]+\.csv)$", 1)


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot_key`` of every file stored under one below ``root``; the files themselves aren't read."""
    root = root.rstrip("/")
    if not path_exists(spark, root):
        return spark.createDataFrame([], "snapshot_key string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    return files.select(_key_of_path().alias("snapshot_key")).where("snapshot_key != ''")


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot row below ``root``, columns aligned by header name.

    Each file's first row names its columns, in any order and number; columns
    it lacks are null.  A snapshot holds some hundred hours, so a file is read
    as one value.  A missing root gives an empty table of the same columns.
    The result has the row shape of the landed snapshot table, ready for
    :func:`moodtide.operators.history.parse_snapshot_rows`.  Files without an
    ``hour`` column, stored elsewhere than under a snapshot key or broken are
    listed by :func:`unreadable_snapshots`.
    """
    return _snapshot_rows(spark, root).where("problem is null").drop("problem")


def unreadable_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot_key`` and ``problem`` of every stored file that gives no rows."""
    return _snapshot_rows(spark, root).where("problem is not null").select("snapshot_key", "problem")
