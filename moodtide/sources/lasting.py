"""Keyed tables that outlast a run: batches are merged in once, however often they come.

A table is a folder. Each batch adds a folder of Parquet files below ``data`` and
then one row to ``log``, which names the batch and its files, so a batch counts
wholly or not at all. Nothing is rewritten in place and nothing is deleted:
:meth:`LastingTable.compact` replaces many small batches by one, and files that
the log no longer uses may be removed by the store's own rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtide.sources.paths import path_exists

_LOG = "batch string, folder string, replaces array<string>"


class LastingTable:
    """Rows below ``path``, reduced by ``merge`` to one row per key when read.

    ``merge`` must give the same result whatever the order and number of times
    it sees a row, as "the newest row of each key" does. Two runs may add
    different batches at the same time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None
    ):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self.partition_by = partition_by or []

    def _live(self) -> dict[str, str]:
        """Folder by batch, without replaced folders. The log has one short row per batch."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return {}
        rows = self.spark.read.schema(_LOG).parquet(f"{self.path}/log").collect()
        replaced = {f for r in rows for f in r.replaces}
        # Two runs that added one batch at once logged it twice; either folder will do.
        return {r.batch: r.folder for r in sorted(rows, key=lambda r: r.folder, reverse=True) if r.folder not in replaced}

    def _add(self, batch: str, rows: DataFrame, replaces: list[str]) -> None:
        folder = f"data/{uuid.uuid4().hex}"
        writer = rows.select(*self.schema.names).write
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(batch, folder, replaces)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def batches(self) -> set[str]:
        """Names of all batches that were merged in."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return set()
        return {r.batch for r in self.spark.read.schema(_LOG).parquet(f"{self.path}/log").select("batch").collect()}

    def apply(self, batch: str, rows: DataFrame) -> bool:
        """Merge ``rows`` in under the name ``batch``; False, and nothing done, if a batch of that name was merged before."""
        if batch in self.batches():
            return False
        self._add(batch, self.merge(rows.select(*self.schema.names)), [])
        return True

    def read(self) -> DataFrame:
        """The merged table; empty before the first batch."""
        folders = sorted(set(self._live().values()))
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.path}/{f}").select(*self.schema.names) for f in folders]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.merge(rows).select(*self.schema.names)

    def compact(self) -> None:
        """Write the merged rows as one batch in place of all others."""
        folders = sorted(set(self._live().values()))
        if len(folders) > 1:
            self._add(f"compacted-{uuid.uuid4().hex}", self.read(), folders)
