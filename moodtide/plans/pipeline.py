"""End-to-end dataflows built from the operators.

``Landed`` wraps the landed tables under one root.  The functions here
compose operators into the tables a run produces: the post-level table, the
hourly combined table, the persona tables and the scorecards.  Everything is
lazy; the run functions in :mod:`moodtide.plans.runs` decide what to write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import DEFAULT_TZ, compose_text, floor_to_hour
from moodtide.operators import backtest, hourly, search
from moodtide.operators.backtest import BASELINE_SOURCE
from moodtide.sources import catalog as catalog_src
from moodtide.sources import classifier, klines, posts, replies
from moodtide.sources.tables import read_table

CANDLE_COLUMNS = [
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
]

# Post columns that asset membership needs.
MEMBER_COLUMNS = ["post_id", "subreddit", "title", "body", "created_at"]

SCORED_POST_COLUMNS = [
    "asset",
    "post_id",
    "search_term",
    "subreddit",
    "title",
    "body",
    "num_comments",
    "created_at",
    "hour",
    "text",
    "sentiment",
    "confidence",
    "sentiment_score",
]


@dataclass
class Landed:
    """The landed tables under ``root``, read lazily with their declared schemas.

    The run options narrow what a run sees, as a live fetch would; by default
    every landed post and candle counts:

    - ``assets``: only these assets (an unknown name is an error);
    - ``subreddit``: search this one forum instead of each asset's list;
    - ``post_limit``: keep the newest N posts per (asset, forum, term);
    - ``as_of`` with ``window_days``: keep posts created in that window;
    - ``market_limit``: keep the newest N hourly candles per asset.

    ``added_scores`` are classifier outputs from elsewhere, such as those of
    earlier runs; they count for posts without a usable landed score.
    """

    spark: SparkSession
    root: str
    tz: str = DEFAULT_TZ
    assets: list[str] | None = None
    subreddit: str | None = None
    post_limit: int | None = None
    as_of: object = None
    window_days: int | None = 30
    market_limit: int | None = None
    added_scores: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    # -- dimensions ---------------------------------------------------------
    def coins(self) -> DataFrame:
        """The asset catalog table, limited to ``assets`` when given."""
        if "_coins" not in self._cache:
            self._cache["_coins"] = catalog_src.select_assets(self.table("coins"), self.assets)
        return self._cache["_coins"]

    def catalog(self, subreddit: str | None = None) -> DataFrame:
        return catalog_src.asset_catalog(self.coins(), subreddit or self.subreddit)

    def persona_keys(self) -> list[str]:
        if "_persona_keys" not in self._cache:
            self._cache["_persona_keys"] = replies.persona_keys(self.table("personas"))
        return self._cache["_persona_keys"]

    # -- candles ------------------------------------------------------------
    def candle_history(self) -> DataFrame:
        return klines.candle_ingest(self.table("kline_payloads"), self.coins(), self.tz)

    def hourly_candles(self) -> DataFrame:
        """1h candles, one per (asset, open_time), keyed by ``hour``.

        ``hour`` is ``open_time`` floored to the hour of the run's zone, the
        same floor the posts get; exchange candles open on whole UTC hours, so
        in whole-hour zones it equals ``open_time``.
        """
        h = self.candle_history().where(F.col("interval") == "1h")
        if self.market_limit is not None:
            newest = klines.latest_candles(h, "1h", self.market_limit).select("asset", "open_time")
            h = h.join(newest, ["asset", "open_time"], "left_semi")
        return h.select("asset", "hour", *CANDLE_COLUMNS, "ignore")

    # -- posts --------------------------------------------------------------
    def latest_posts(self, columns: list[str] | None = None) -> DataFrame:
        return posts.latest_posts(self.table("raw_posts"), columns)

    def ingested_posts(self) -> DataFrame:
        return posts.ingest_posts(self.table("raw_posts"))

    def scores(self) -> DataFrame:
        landed = classifier.classifier_output_ingest(self.table("classifier_outputs"))
        if self.added_scores is None:
            return landed
        return classifier.fill_scores(landed, classifier.classifier_output_ingest(self.added_scores))

    def members(self) -> DataFrame:
        """Distinct (asset, post) memberships with the post's time and forum."""
        if self.as_of is not None or self.post_limit is not None:
            return self.scored_posts().select("asset", "post_id", "subreddit", "created_at")
        return search.asset_posts(self.latest_posts(MEMBER_COLUMNS), self.catalog())

    def scored_posts(self, *more: str) -> DataFrame:
        """The post-level table: each asset's posts under their first search, with scores and ``more`` post columns.

        Built once per ``Landed`` and reused, so plans that need it twice share one subtree.
        """
        if ("_scored", more) not in self._cache:
            self._cache["_scored", more] = self._scored_posts(*more)
        return self._cache["_scored", more]

    def _scored_posts(self, *more: str) -> DataFrame:
        """Builds :meth:`scored_posts`.

        Membership is decided on the latest landing of each post; the scores
        join by post id.  Both sides come out of a grouping by post id, so the
        join needs no further exchange of either side.
        """
        carry = ["title", "body", "num_comments", "created_at", *more]
        matches = search.match_posts(self.latest_posts(MEMBER_COLUMNS + ["num_comments"]), self.catalog())
        if self.as_of is not None or self.post_limit is not None:
            matches = search.limit_matches(matches, self.as_of, self.post_limit, self.window_days)
        members = search.first_search(matches, carry)
        s = self.scores().select("post_id", F.col("label").alias("sentiment"), "confidence", "sentiment_score")
        joined = members.join(s, "post_id", "left")
        return joined.select(
            "asset",
            "post_id",
            "search_term",
            "subreddit",
            "title",
            "body",
            "num_comments",
            "created_at",
            floor_to_hour("created_at", self.tz).alias("hour"),
            compose_text("title", "body").alias("text"),
            "sentiment",
            "confidence",
            "sentiment_score",
            *more,
        )

    def persona_wide(self) -> DataFrame:
        return replies.persona_reply_ingest(self.table("persona_replies"), self.persona_keys())

    def persona_posts(self, scored: DataFrame | None = None) -> DataFrame:
        """Scored posts that have persona replies, with the persona columns."""
        scored = scored if scored is not None else self.scored_posts()
        return scored.join(self.persona_wide(), "post_id").select(*SCORED_POST_COLUMNS, *self.persona_columns())

    def panel_hours(self) -> DataFrame:
        """Per (asset, hour): the baseline measures, every persona's mean score and the number of judged posts.

        Persona scores join the scored posts once, so both kinds of measures come
        from one reading of the posts and one grouping.
        """
        keys = self.persona_keys()
        judged = self.persona_wide().withColumn("_judged", F.lit(True))
        posts = self.scored_posts().join(judged, "post_id", "left")
        return posts.groupBy("asset", "hour").agg(
            F.avg("sentiment_score").alias("average_sentiment"),
            F.count("post_id").alias("mentions"),
            F.avg("confidence").alias("average_confidence"),
            *[F.avg(f"{p}_score").alias(f"{p}_avg_score") for p in keys],
            F.avg("persona_divergence").alias("persona_divergence_avg"),
            F.count("_judged").alias("judged_posts"),
        )

    def panel_returns(self, horizon: int = 1) -> DataFrame:
        """Hourly candles with forward returns and :meth:`panel_hours`; hours without posts get baseline zeros and persona nulls.

        Hours with posts but no candle stay, with ``is_candle`` null: they tell
        which assets have judged posts.
        """
        candles = backtest.forward_return(self.hourly_candles(), horizon).select("asset", "hour", "close", "forward_return", F.lit(True).alias("is_candle"))
        merged = candles.join(self.panel_hours(), ["asset", "hour"], "full")
        return merged.withColumns(
            {
                "average_sentiment": F.coalesce("average_sentiment", F.lit(0.0)),
                "mentions": F.coalesce("mentions", F.lit(0)).cast("long"),
                "is_judged": F.col("judged_posts") > 0,
            }
        )

    def score_sources(self) -> dict[str, str]:
        """Score column by source name: the baseline, then every persona."""
        return {BASELINE_SOURCE: "average_sentiment", **{p: f"{p}_avg_score" for p in self.persona_keys()}}

    def persona_columns(self) -> list[str]:
        cols = []
        for p in self.persona_keys():
            cols += [f"{p}_sentiment", f"{p}_score", f"{p}_reasoning"]
        return cols + ["persona_divergence"]


def combined_table(candles: DataFrame, scored: DataFrame) -> DataFrame:
    """Hourly candles with the hourly sentiment measures of each asset's posts (zeros where none).

    Posts that a run scored itself are counted if ``scored`` marks them by ``newly_scored``.
    """
    counts = [c for c in scored.columns if c == "newly_scored"]
    return hourly.merge_market_sentiment(candles, hourly.hourly_sentiment(scored, *counts), *counts)


def persona_scorecard(
    combined: DataFrame,
    persona_posts: DataFrame,
    keys: list[str],
    horizon: int = 1,
    min_mentions: int = 1,
) -> DataFrame:
    """Predictiveness of the baseline and every persona, persona sources only for assets with persona posts."""
    returns = backtest.forward_return(combined, horizon).withColumn("_series", F.lit(True))
    hp = hourly.hourly_personas(persona_posts, keys).drop("mentions").withColumn("_persona", F.lit(True))
    # A full outer join keeps hours with persona rows but no candle, so the
    # scorecard knows which assets have persona posts without a second pass.
    merged = returns.join(hp, ["asset", "hour"], "full")
    sources = {BASELINE_SOURCE: "average_sentiment", **{p: f"{p}_avg_score" for p in keys}}
    return backtest.predictiveness(merged, sources, min_mentions, keys, presence=("_series", "_persona"))
