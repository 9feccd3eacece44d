"""Versioned Parquet tables for incremental jobs.

Each commit writes a complete new version ``v=NNNNNNNNNN`` of a table below
its folder; readers take the newest committed version.  A micro-batch ``n``
always reads versions older than ``n`` and writes version ``n`` in overwrite
mode, so replaying a batch after a failure rewrites the same version instead
of applying it twice.  (With a table format such as Delta Lake the commit
would be a MERGE; plain Parquet keeps the job dependency-free.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        if isinstance(schema, str):
            schema = spark.createDataFrame([], schema).schema
        self.schema = schema
        self.partition_by = partition_by or []

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self._versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` when given); empty if none."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v:010d}")
        return df.select(*self.schema.names)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing a partial write of the same version)."""
        w = df.select(*self.schema.names).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/v={version:010d}")
        return self.read(before=version + 1)


# A batch that touches more partition values than this rewrites the whole table.
MAX_TOUCHED_PARTITIONS = 100_000


class PartitionedTable:
    """A keyed Parquet table partitioned by one column; a batch rewrites only the partitions it touches.

    Rows are never removed, only replaced, so Spark's dynamic partition
    overwrite (which replaces exactly the partitions present in the new data)
    is enough.  A commit first writes the new rows of the touched partitions
    to a staging folder for the batch, then overwrites those partitions from
    it.  A replayed batch finds its complete staging folder and only repeats
    the overwrite, so it is never merged twice.
    """

    def __init__(self, spark: SparkSession, path: str, staging_root: str, schema: StructType | str, part: str, part_of, keys: list[str]):
        self.keys = keys
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_root = staging_root.rstrip("/")
        if isinstance(schema, str):
            schema = spark.createDataFrame([], schema).schema
        self.schema = schema
        self.part = part
        self.part_of = part_of

    def _exists(self, path: str) -> bool:
        from moodtide.sources.paths import path_exists

        return path_exists(self.spark, path)

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).withColumn(self.part, self.part_of(df))

    def read(self, values: list | None = None) -> DataFrame:
        """The table (only partitions ``values`` when given); empty when nothing is committed yet."""
        if not self._exists(f"{self.path}"):
            return self.spark.createDataFrame([], self.schema)
        full = self._with_part(self.spark.createDataFrame([], self.schema)).schema
        df = self.spark.read.schema(full).parquet(self.path)
        if values is not None:
            from pyspark.sql import functions as F

            df = df.where(F.col(self.part).isin(values))
        return df.select(*self.schema.names)

    def touched(self, rows: DataFrame) -> list | None:
        """Partition values of ``rows`` (None, meaning all, beyond the bound)."""
        vals = [r[0] for r in rows.select(self.part_of(rows).alias("_p")).distinct().limit(MAX_TOUCHED_PARTITIONS + 1).collect()]
        return None if len(vals) > MAX_TOUCHED_PARTITIONS else vals

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows`` (all rows of those partitions) as batch ``batch_id``.

        Batch 0 starts from an empty table by definition, so it writes the
        table directly with a full overwrite; a replay of it recomputes the
        same rows from the batch alone.
        """
        def laid_out(df: DataFrame) -> DataFrame:
            # A range on (partition, key) gives each task a contiguous run of
            # partitions, so a task writes few files, and still spreads one
            # very large partition over several tasks.
            return self._with_part(df).repartitionByRange(self.part, *self.keys)

        if batch_id == 0:
            laid_out(rows).write.mode("overwrite").partitionBy(self.part).parquet(self.path)
            return
        staging = f"{self.staging_root}/batch={batch_id:010d}"
        if not self._exists(f"{staging}/_SUCCESS"):
            laid_out(rows).write.mode("overwrite").partitionBy(self.part).parquet(staging)
        full = self._with_part(self.spark.createDataFrame([], self.schema)).schema
        staged = self.spark.read.schema(full).parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part)
            .parquet(self.path)
        )
