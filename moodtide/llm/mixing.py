"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.tables import WORD, saved, small

#: Documents whose copies are rounded together in one step of the reduction tree.
BLOCK = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn. They
    divide ``share`` times all sizes by weight, none above ``most_repeats``
    times its own size; the excess goes to the others by weight. In order of
    cap per unit of weight, the water level is the largest share per weight
    that is left once all smaller caps are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    filled = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - filled("cap"))
        .withColumn("left_weight", F.sum("weight").over(everything) - filled("weight"))
        .withColumn("level", F.max(F.col("left") / F.col("left_weight")).over(everything))
        .select("source", "source_size", "n_docs", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _pair(state: Column, x: Column, seed: int) -> Column:
    """Move words between two documents with fractional copies until one of them is whole.

    The direction is random, with odds that keep both expectations. The whole
    one joins ``done``, the other stays ``open``.
    """
    a = state["open"]
    up = F.least(a["size"] * (1 - a["part"]), x["size"] * x["part"])
    down = F.least(a["size"] * a["part"], x["size"] * (1 - x["part"]))
    draw = F.pmod(F.xxhash64(F.lit(seed), a["draw"], x["draw"]), F.lit(1 << 52)) / float(1 << 52)

    def moved(m: Column) -> Column:
        def part(row: Column, words: Column) -> Column:
            p = row["part"] + words / row["size"]
            whole = F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)
            return row.withField("part", whole)

        words = F.when(draw * (m["up"] + m["down"]) < m["down"], m["up"]).otherwise(-m["down"])
        return _let(words, lambda w: F.struct(part(a, w).alias("a"), part(x, -w).alias("x")))

    def settled(pair: Column) -> Column:
        x_whole = pair["x"]["part"].isin(0.0, 1.0)
        return F.struct(
            F.concat(state["done"], F.array(F.when(x_whole, pair["x"]).otherwise(pair["a"]))).alias("done"),
            F.when(x_whole, pair["a"]).otherwise(pair["x"]).alias("open"),
        )

    return _let(_let(F.struct(up.alias("up"), down.alias("down")), moved), settled)


def _round_copies(parts: DataFrame, largest: int, seed: int) -> DataFrame:
    """Make ``part`` 0 or 1 in every row of ``source``, ``n_docs``, ``row`` (size, draw, part, ...).

    A tree of groupings: each block of a source settles all its rows but one,
    and the rest meet in the next level's blocks. ``largest`` is the number of
    rows of the largest source. The last open row of a source rounds to the
    nearer side, so a source misses its target by half a document at most.
    """
    settled, n = None, max(1, largest)
    level, last = 0, False
    while not last:
        last = n <= BLOCK
        blocks = F.lit(1) if last else F.greatest(F.lit(1), F.ceil(F.col("n_docs") / float(BLOCK ** (level + 1))))
        block = F.pmod(F.xxhash64(F.lit(seed + level), F.col("row.draw"), F.col("row.size")), blocks)
        rows = parts.groupBy("source", "n_docs", block.alias("block")).agg(
            F.sort_array(F.collect_list("row"), asc=False).alias("rows")
        )
        first = F.struct(F.slice("rows", 1, 0).alias("done"), F.col("rows")[0].alias("open"))
        folded = F.aggregate(F.slice("rows", 2, 1 << 30), first, lambda s, x: _pair(s, x, seed))
        out = saved(rows.select("source", "n_docs", folded.alias("s")), f"mix-level-{level}")
        done = out.select("source", "n_docs", F.explode("s.done").alias("row"))
        parts = out.select("source", "n_docs", F.col("s.open").alias("row"))
        settled = done if settled is None else settled.unionByName(done)
        n, level = math.ceil(n / BLOCK), level + 1
    nearest = F.when(F.col("row.part") >= 0.5, 1.0).otherwise(0.0)
    return settled.unionByName(parts.withColumn("row", F.col("row").withField("part", nearest)))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0, seed: int = 7
) -> DataFrame:
    """How often to take each document so that sources reach their target sizes.

    Returns a row per row of ``docs`` (``doc_id``, ``source``, ``text``):
    ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its source,
    ``copies`` and ``taken`` = copies x size. A source's documents are each
    expected ``target / source_size`` times; the whole part is taken by all and
    the fraction is rounded by pairing documents, which keeps the source's sum
    of words. Draws depend on ids and sizes alone, so reruns agree. Documents
    without words take no copies; repeated rows are drawn one by one.
    """
    sizes = saved(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes",
    )
    targets = saved(source_targets(sizes, weights, share, most_repeats), "mix-targets")
    wanted = F.col("target") / F.col("source_size")
    rows = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        "n_docs",
        F.struct(
            F.col("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            F.when(F.col("size") > 0, wanted - F.floor(wanted + 1e-9)).otherwise(0.0).alias("part"),
            F.col("doc_id"),
            F.when(F.col("size") > 0, F.floor(wanted + 1e-9)).otherwise(0).cast("long").alias("whole"),
            F.col("source_size"),
            F.col("target"),
        ).alias("row"),
    )
    open_part = F.col("row.part") > 1e-9
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    rounded = _round_copies(rows.where(open_part), largest, seed).unionByName(rows.where(~open_part))
    copies = F.col("row.whole") + F.when(F.col("row.part") > 0.5, 1).otherwise(0)
    return rounded.select(
        "row.doc_id",
        "row.size",
        "row.source_size",
        "row.target",
        (copies * F.col("row.size")).alias("taken"),
        copies.alias("copies"),
    )


def take_copies(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`mix_sources` takes it, with a column ``copy`` from 1.

    Rows with the same ``doc_id`` are taken alike, as often as the one drawn
    most. An earlier column ``copy`` is replaced.
    """
    drawn = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.join(small(saved(drawn, "mix-copies")), F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))
