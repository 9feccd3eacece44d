"""Incremental maintenance of the hourly tables from batches of landed rows.

State is kept as entity tables (latest posts, latest classifier scores,
latest persona replies, the candle history) plus the derived hourly tables.
Entity tables are partitioned (posts by UTC day of creation, the candle
history by asset, scores and replies by a hash bucket of the post id) and a
batch rewrites only the partitions it touches.  The batch then works out
which hours it touched, recomputes only those hours from the entity tables
and swaps them into the derived tables, which are small (one row per asset
and hour) and kept as versions.  Because every derived row is a function of
the entity tables alone, the state after any batch split or arrival order
equals the batch job over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import DEFAULT_TZ, floor_to_hour, label_to_score, nan_to_null, utc_date
from moodtide.operators import hourly, search, signals
from moodtide.plans.pipeline import CANDLE_COLUMNS
from moodtide.sources import catalog as catalog_src
from moodtide.sources import klines, posts, replies
from moodtide.streaming.state import MAX_TOUCHED_PARTITIONS, PartitionedTable, VersionedTable

# Hash buckets of the post id for the score and reply tables.
POST_BUCKETS = 64


def _post_bucket(df: DataFrame) -> F.Column:
    return F.pmod(F.xxhash64(df["post_id"]), F.lit(POST_BUCKETS)).cast("int")

SCORE_STATE_COLUMNS = ["post_id", "model", "label", "confidence", "scored_at", "first_scored_at"]
REPLY_STATE_COLUMNS = ["post_id", "persona_key", "status", "reply", "replied_at"]
HOURLY_COLUMNS = ["asset", "hour", "average_sentiment", "mentions", "average_confidence"]
COMBINED_COLUMNS = ["asset", "hour", *CANDLE_COLUMNS, "average_sentiment", "mentions", "average_confidence"]


def reduce_scores(rows: DataFrame) -> DataFrame:
    """Classifier rows (raw or already reduced) to one row per post: latest wins, first time kept."""
    if "first_scored_at" not in rows.columns:
        rows = rows.withColumn("first_scored_at", F.col("scored_at"))
    latest = F.max_by(F.struct("model", "label", "confidence", "scored_at"), F.struct("scored_at", "model", "label", "confidence"))
    return rows.groupBy("post_id").agg(latest.alias("r"), F.min("first_scored_at").alias("first_scored_at")).select(
        "post_id", "r.model", "r.label", "r.confidence", "r.scored_at", "first_scored_at"
    )


def score_view(state: DataFrame) -> DataFrame:
    """Scores as the run consumes them: sentiment score and NaN-free confidence per post."""
    return state.select(
        "post_id",
        F.col("label").alias("sentiment"),
        nan_to_null("confidence").alias("confidence"),
        label_to_score("label").alias("sentiment_score"),
    )


def reduce_replies(rows: DataFrame) -> DataFrame:
    """Persona reply rows to the latest per (post, persona)."""
    latest = F.max_by(F.struct("status", "reply", "replied_at"), F.struct("replied_at", "status", "reply"))
    return rows.groupBy("post_id", "persona_key").agg(latest.alias("r")).select("post_id", "persona_key", "r.status", "r.reply", "r.replied_at")


@dataclass
class Batch:
    """Landed rows arriving together; any part may be None."""

    payloads: DataFrame | None = None
    raw_posts: DataFrame | None = None
    classifier_outputs: DataFrame | None = None
    persona_replies: DataFrame | None = None


class HourlyState:
    """Entity and hourly tables below ``path``, updated batch by batch."""

    def __init__(self, spark: SparkSession, path: str, coins: DataFrame, personas: DataFrame | None = None, tz: str = DEFAULT_TZ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.coins = coins
        self.tz = tz
        self.catalog = catalog_src.asset_catalog(coins)
        self.keys = replies.persona_keys(personas) if personas is not None else []
        empty_posts = posts.ingest_posts(spark.createDataFrame([], _raw_posts_schema()))
        staging = f"{self.path}/_staging"
        self.posts = PartitionedTable(spark, f"{self.path}/posts", f"{staging}/posts", empty_posts.schema, "day", lambda d: utc_date(d["created_at"]), ["post_id"])
        self.scores = PartitionedTable(spark, f"{self.path}/scores", f"{staging}/scores", _score_state_schema(), "bucket", _post_bucket, ["post_id"])
        self.replies = PartitionedTable(spark, f"{self.path}/replies", f"{staging}/replies", _reply_state_schema(), "bucket", _post_bucket, ["post_id", "persona_key"])
        empty_candles = klines.candle_ingest(spark.createDataFrame([], _payload_schema()), coins, tz)
        self.candles = PartitionedTable(spark, f"{self.path}/candles", f"{staging}/candles", empty_candles.schema, "asset_part", lambda d: d["asset"], ["asset", "interval", "open_time"])
        self.hourly = VersionedTable(spark, f"{self.path}/hourly_sentiment", _hourly_schema(spark))
        self.combined = VersionedTable(spark, f"{self.path}/combined", _combined_schema(spark, empty_candles), ["asset"])
        self.personas_hourly = None
        if self.keys:
            self.personas_hourly = VersionedTable(spark, f"{self.path}/hourly_personas", _personas_schema(spark, self.keys))
        self.clusters = VersionedTable(spark, f"{self.path}/clusters", _cluster_schema(spark))

    # -- helpers ------------------------------------------------------------
    def _posts_with_hour(self, posts_state: DataFrame) -> DataFrame:
        return posts_state.select(*posts.POST_COLUMNS, "first_fetched_at").withColumn("hour", floor_to_hour("created_at", self.tz))

    def _members(self, posts_state: DataFrame, carry: list[str]) -> DataFrame:
        return search.first_search(search.match_posts(posts_state, self.catalog), carry)

    # -- one batch ----------------------------------------------------------
    def apply(self, batch: Batch, version: int, derive: tuple[str, ...] = ("hourly", "combined")) -> None:
        """Apply ``batch`` as batch ``version`` and recompute the touched parts of ``derive``.

        Batch 0 must be the first batch applied to this state.
        """
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            # The batch aggregates feed several steps; keep them for this batch only.
            held.append(df.persist())
            return df

        try:
            self._apply(batch, version, derive, hold)
        finally:
            for df in held:
                df.unpersist()

    def _apply(self, batch: Batch, version: int, derive: tuple[str, ...], hold) -> None:
        touched_ids = []
        touched_hours = []
        post_days = None
        if batch.raw_posts is not None:
            valid, _ = posts.split_valid_posts(batch.raw_posts)
            batch_posts = hold(posts.ingest_posts(valid))
            post_days = self.posts.touched(batch_posts)
            self.posts.commit(version, posts.upsert_posts(self.posts.read(post_days), batch_posts))
            touched_hours.append(batch_posts.select(floor_to_hour("created_at", self.tz).alias("hour")))
        if batch.classifier_outputs is not None:
            batch_scores = hold(reduce_scores(batch.classifier_outputs))
            buckets = self.scores.touched(batch_scores)
            self.scores.commit(version, reduce_scores(self.scores.read(buckets).unionByName(batch_scores)))
            touched_ids.append(batch_scores.select("post_id"))
        if batch.persona_replies is not None:
            batch_replies = hold(reduce_replies(batch.persona_replies))
            buckets = self.replies.touched(batch_replies)
            self.replies.commit(version, reduce_replies(self.replies.read(buckets).unionByName(batch_replies)))
            touched_ids.append(batch_replies.select("post_id"))
        touched_candles = None
        if batch.payloads is not None:
            decoded = hold(klines.candle_ingest(batch.payloads, self.coins, self.tz))
            days = self.candles.touched(decoded)
            self.candles.commit(version, klines.merge_candles(self.candles.read(days), decoded))
            touched_candles = decoded.where(F.col("interval") == "1h").select("asset", "hour").distinct()

        if touched_ids and version > 0:
            # (Before batch 0 nothing had landed, so its own posts cover every hour it touches.)
            ids = touched_ids[0]
            for more in touched_ids[1:]:
                ids = ids.unionByName(more)
            # Hours of already landed posts whose scores or replies changed.
            known = self.posts.read().select("post_id", "created_at").join(ids.distinct(), "post_id", "left_semi")
            touched_hours.append(known.select(floor_to_hour("created_at", self.tz).alias("hour")))
        hours = None
        if touched_hours:
            hours = touched_hours[0]
            for more in touched_hours[1:]:
                hours = hours.unionByName(more)
            hours = hold(hours.distinct())

        needs_posts = hours is not None and ("hourly" in derive or "personas" in derive)
        hp = self._posts_in_hours(hours) if needs_posts else None
        if hours is not None and "hourly" in derive:
            self._update_hourly(hp, self.scores.read(), hours, version)
        if hours is not None and "personas" in derive and self.personas_hourly is not None:
            self._update_personas(hp, self.replies.read(), hours, version)
        if "clusters" in derive and post_days is not None:
            self._update_clusters(post_days, version)
        if "combined" in derive and (hours is not None or touched_candles is not None):
            self._update_combined(self.candles.read(), hours, touched_candles, version)

    def _posts_in_hours(self, hours: DataFrame) -> DataFrame:
        """Posts whose hour is in ``hours``, read from the day partitions those hours cover."""
        hour_end = F.timestamp_micros(F.unix_micros("hour") + F.lit(3_600_000_000 - 1))
        covered = hours.select(F.explode(F.array(utc_date("hour"), utc_date(hour_end))).alias("d")).distinct()
        days = [r[0] for r in covered.limit(MAX_TOUCHED_PARTITIONS + 1).collect()]
        chosen = None if len(days) > MAX_TOUCHED_PARTITIONS else days
        return self._posts_with_hour(self.posts.read(chosen)).join(hours, "hour", "left_semi")

    def _update_hourly(self, hp: DataFrame, scores_state: DataFrame, touched_hours: DataFrame, version: int) -> None:
        members = self._members(hp, ["hour"])
        scored = members.join(score_view(scores_state), "post_id", "left")
        fresh = hourly.hourly_sentiment(scored).select(*HOURLY_COLUMNS)
        kept = self.hourly.read(version).join(touched_hours, "hour", "left_anti")
        self.hourly.commit(kept.unionByName(fresh), version)

    def _update_personas(self, hp: DataFrame, replies_state: DataFrame, touched_hours: DataFrame, version: int) -> None:
        members = self._members(hp, ["hour"])
        wide = replies.persona_reply_ingest(replies_state, self.keys)
        pp = members.join(wide, "post_id")
        fresh = hourly.hourly_personas(pp, self.keys)
        cols = self.personas_hourly.schema.names
        kept = self.personas_hourly.read(version).join(touched_hours, "hour", "left_anti")
        self.personas_hourly.commit(kept.unionByName(fresh.select(*cols)), version)

    def _update_clusters(self, days: list | None, version: int, window_minutes: int = 10, min_posts: int = 3) -> None:
        """Recompute the timing bins of the UTC days the batch's posts fall on (a bin never spans two days)."""
        day_posts = self.posts.read(days)
        members = self._members(day_posts.select(*posts.POST_COLUMNS), ["created_at"])
        fresh = signals.coordinated_timing(members, window_minutes, min_posts)
        kept = self.clusters.read(version)
        if days is not None:
            kept = kept.where(~utc_date("bin_start").isin(days))
        else:
            kept = kept.limit(0)
        self.clusters.commit(kept.unionByName(fresh.select(*self.clusters.schema.names)), version)

    def _update_combined(self, candles_state: DataFrame, touched_hours, touched_candles, version: int) -> None:
        c = candles_state.where(F.col("interval") == "1h").select("asset", "hour", *CANDLE_COLUMNS)
        flags = c.select("asset", "hour")
        if touched_hours is not None:
            flags = flags.join(touched_hours.withColumn("_h", F.lit(True)), "hour", "left")
        else:
            flags = flags.withColumn("_h", F.lit(None).cast("boolean"))
        if touched_candles is not None:
            flags = flags.join(touched_candles.withColumn("_c", F.lit(True)), ["asset", "hour"], "left")
        else:
            flags = flags.withColumn("_c", F.lit(None).cast("boolean"))
        keys = flags.where(F.col("_h").isNotNull() | F.col("_c").isNotNull()).select("asset", "hour")
        fresh = hourly.merge_market_sentiment(c.join(keys, ["asset", "hour"], "left_semi"), self.hourly.read(version + 1))
        kept = self.combined.read(version).join(keys, ["asset", "hour"], "left_anti")
        self.combined.commit(kept.unionByName(fresh.select(*self.combined.schema.names)), version)


def _raw_posts_schema():
    from moodtide.sources.tables import RAW_POSTS

    return RAW_POSTS


def _payload_schema():
    from moodtide.sources.tables import KLINE_PAYLOADS

    return KLINE_PAYLOADS


def _score_state_schema():
    return "post_id string, model string, label string, confidence double, scored_at timestamp, first_scored_at timestamp"


def _reply_state_schema():
    return "post_id string, persona_key string, status string, reply string, replied_at timestamp"


def _ddl(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _hourly_schema(spark):
    return _ddl(spark, "asset string, hour timestamp, average_sentiment double, mentions bigint, average_confidence double")


def _combined_schema(spark, empty_candles):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty_candles.schema.fields if f.name in CANDLE_COLUMNS)
    return _ddl(spark, f"asset string, hour timestamp, {fields}, average_sentiment double, mentions bigint, average_confidence double")


def _personas_schema(spark, keys):
    cols = ", ".join(f"{p}_avg_score double" for p in keys)
    return _ddl(spark, f"asset string, hour timestamp, {cols}, persona_divergence_avg double, mentions bigint")


def _cluster_schema(spark):
    return _ddl(spark, "asset string, bin_start timestamp, post_count bigint, post_ids array<string>")
