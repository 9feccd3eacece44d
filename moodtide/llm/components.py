"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tables import saved


def _settled(edges: DataFrame) -> bool:
    """Whether every id has one link down or only links from above."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    return not ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").count()


def contract(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """Links (``a`` above ``b``) that connect what the stored ``links`` connect, drawn towards the smallest ids.

    Each round ties every node's neighbours to the smallest of them (first the
    larger, then the smaller neighbours). Without ``rounds`` this goes on until
    every link leads to the smallest id that links reach; a path of n links
    needs about log n rounds.
    """
    edges, done = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), 0
    while done != rounds and not (rounds is None and _settled(edges)):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(down, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            down.select("a", F.col("least").alias("b"))
        )
        edges, done = saved(smaller.where("a != b").distinct(), "links"), done + 1
    return edges


def roots(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that a contracted link ties it to; ids that only others lead to are their own."""
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root"))
    )
    return ends.groupBy("id").agg(F.min("root").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links reach, from stored rows of ``a`` and ``b``.

    Ids without links are absent.
    """
    return roots(contract(links))
