"""Per-post persona spread and pairwise persona agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.sources.replies import divergence


def persona_divergence(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Per post: valid personas, max and min score, and their spread when all are present."""
    scores = [F.col(f"{p}_score") for p in keys]
    valid = sum((s.isNotNull().cast("int") for s in scores), F.lit(0))
    hi = F.greatest(*scores) if len(scores) > 1 else scores[0]
    lo = F.least(*scores) if len(scores) > 1 else scores[0]
    return wide.select(
        "post_id",
        valid.cast("int").alias("valid_personas"),
        hi.cast("int").alias("max_score"),
        lo.cast("int").alias("min_score"),
        divergence(scores).alias("persona_divergence"),
    )


def persona_agreement(wide: DataFrame, keys: list[str]) -> DataFrame:
    """How often each pair of personas (earlier one first) gives the same score on a post.

    Pairs come from the panel, not the data: one aggregation over the wide
    per-post table counts every pair, and the result is turned into rows, so
    no self-join and no per-post pair rows are produced.
    """
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        sa, sb = F.col(f"{a}_score"), F.col(f"{b}_score")
        both = sa.isNotNull() & sb.isNotNull()
        aggs += [F.count_if(both).alias(f"b{i}"), F.count_if(both & (sa == sb)).alias(f"g{i}")]
    totals = wide.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("persona_a"),
                    F.lit(b).alias("persona_b"),
                    F.col(f"b{i}").alias("both_scored"),
                    F.col(f"g{i}").alias("agreements"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    out = totals.select(rows.alias("r")).select("r.*")
    return out.withColumn(
        "agreement_rate",
        F.try_divide(F.col("agreements").cast("double"), F.when(F.col("both_scored") != 0, F.col("both_scored"))),
    )


def persona_panel_drift(latest: DataFrame) -> DataFrame:
    """Per persona and UTC month of the reply: valid replies and the share of each label.

    ``latest`` holds one parsed reply per (post, persona) with ``sentiment``
    and ``replied_at``; invalid replies (null sentiment) are left out.
    """
    from moodtide.functions.columns import utc_month

    valid = latest.where(F.col("sentiment").isNotNull())
    n = F.count(F.lit(1))
    return valid.groupBy("persona_key", utc_month("replied_at").alias("month")).agg(
        n.alias("replies"),
        *[(F.count_if(F.col("sentiment") == lab) / n).alias(f"{lab}_share") for lab in ("positive", "negative", "neutral")],
    )
