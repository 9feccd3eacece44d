"""The asset catalog: trading pair and ordered (subreddit, term) searches per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it is proven to hold at most this
# many rows; above it the planner's own size checks pick the join.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``df``; beyond the bound
    the frame is returned as it is and Spark chooses a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def asset_catalog(coins: DataFrame, subreddit: str | None = None) -> DataFrame:
    """One row per (asset, subreddit, search term) the asset is searched with.

    ``subreddit_pos`` and ``term_pos`` are the 1-based positions in the asset's
    lists, so the configured order survives the explode; a ``subreddit``
    argument replaces every asset's list with that single forum (position 1).
    Text is copied as stored.  An asset with an empty list contributes nothing.
    """
    terms = coins.select(
        "asset",
        "symbol",
        "trading_pair",
        "subreddits",
        F.posexplode("search_terms").alias("term_idx", "search_term"),
    )
    if subreddit is None:
        pairs = terms.select(
            "*", F.posexplode("subreddits").alias("sub_idx", "subreddit")
        )
        pos = F.col("sub_idx") + 1
    else:
        pairs = terms.withColumn("subreddit", F.lit(subreddit))
        pos = F.lit(1)
    return pairs.select(
        "asset",
        "symbol",
        "trading_pair",
        "subreddit",
        pos.cast("int").alias("subreddit_pos"),
        "search_term",
        (F.col("term_idx") + 1).cast("int").alias("term_pos"),
    )


def select_assets(coins: DataFrame, assets: list[str] | None) -> DataFrame:
    """The catalog rows of ``assets`` (all rows when None); an unknown asset is an error."""
    if assets is None:
        return coins
    wanted = list(dict.fromkeys(assets))
    found = {r["asset"] for r in coins.where(F.col("asset").isin(wanted)).select("asset").distinct().collect()}
    missing = [a for a in wanted if a not in found]
    if missing:
        raise KeyError(f"unknown assets: {missing}")
    return coins.where(F.col("asset").isin(wanted))
