"""Scoring inside a run: posts without a usable score are scored once and remembered."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.columns import compose_text, first_chars
from moodtide.operators.scoring import PERSONA_CHARS, REPLY_FORMAT, keyword_classifier, leaning_persona_client, score_sentiment, single_persona_udf
from moodtide.sources.lasting import LastingTable
from moodtide.sources.replies import divergence, persona_reply_ingest
from moodtide.sources.tables import CLASSIFIER_OUTPUTS, PERSONA_REPLIES


def _newest_score(outputs: DataFrame) -> DataFrame:
    rest = [c for c in CLASSIFIER_OUTPUTS.names if c != "post_id"]
    newest = F.max_by(F.struct(*rest), F.struct("scored_at", "model", "label", "confidence", "error"))
    return outputs.groupBy("post_id").agg(newest.alias("s")).select("post_id", "s.*")


def score_table(spark: SparkSession, path: str) -> LastingTable:
    """A lasting table of the scores that runs gave themselves: the newest classifier output per post."""
    return LastingTable(spark, path, CLASSIFIER_OUTPUTS, _newest_score)


@dataclass
class PostScorer:
    """What a run needs to score posts itself.

    ``factory`` builds the classifier once per worker, ``model`` names it in the
    stored outputs, and ``store`` keeps them for later runs.
    """

    store: LastingTable
    factory: Callable[[], object] = keyword_classifier
    model: str = "keyword"

    def fill(self, posts: DataFrame, out_dir: str, scored_at: datetime | None = None) -> DataFrame:
        """Score the posts of a written post-level table that have no ``sentiment_score``.

        A post is sent to the classifier once, whatever the number of its
        assets. The answers are written before anything reads them, so no later
        step calls again. A failed call leaves the score null; the next run tries
        that post again. ``newly_scored`` marks the posts that got their score here.
        """
        first = lambda c: F.first(c).alias(c)
        missing = posts.where("sentiment_score is null").groupBy("post_id").agg(first("title"), first("body"))
        answers = score_sentiment(missing, self.factory).select(
            "post_id",
            F.lit(self.model).alias("model"),
            F.col("sentiment").alias("label"),
            "confidence",
            F.when(F.col("sentiment").isNull(), "no answer").alias("error"),
            F.lit(scored_at or datetime.now(timezone.utc)).cast("timestamp").alias("scored_at"),
            "sentiment_score",
        )
        spark, path = posts.sparkSession, f"{out_dir}/new_scores"
        answers.write.mode("errorifexists").parquet(path)
        answers = spark.read.schema(answers.schema).parquet(path)
        self.store.apply(f"run-{uuid.uuid4().hex}", answers)

        new = answers.select("post_id", F.struct("label", "confidence", "sentiment_score").alias("new"))
        called = F.col("new").isNotNull()
        pick = lambda c, field: F.when(called, F.col(f"new.{field}")).otherwise(F.col(c)).alias(c)
        filled = {"sentiment": pick("sentiment", "label"), "confidence": pick("confidence", "confidence"), "sentiment_score": pick("sentiment_score", "sentiment_score")}
        return posts.join(new, "post_id", "left").select(
            *[filled.get(c, F.col(c)) for c in posts.columns], F.col("new.sentiment_score").isNotNull().alias("newly_scored")
        )


def _newest_reply(replies: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("status", "reply", "replied_at"), F.struct("replied_at", "status", "reply"))
    return replies.groupBy("post_id", "persona_key").agg(newest.alias("r")).select("post_id", "persona_key", "r.*")


def reply_table(spark: SparkSession, path: str) -> LastingTable:
    """A lasting table of the persona replies that runs asked for: the newest per post and persona."""
    return LastingTable(spark, path, PERSONA_REPLIES, _newest_reply)


@dataclass
class PanelScorer:
    """What a run needs to ask personas itself: the panel of (persona_key, prompt) in order, a client factory and a ``store``."""

    store: LastingTable
    panel: list[tuple[str, str]]
    factory: Callable[[], object] = leaning_persona_client
    concurrency: int = 5
    instructions: str = REPLY_FORMAT

    def judge(self, posts: DataFrame, landed: DataFrame, out_dir: str, asked_at: datetime | None = None) -> DataFrame:
        """Every persona's score of each of ``posts``, its ``persona_divergence`` and ``new_calls``.

        ``posts`` has ``post_id``, ``title`` and ``body``, a row or more per post;
        ``landed`` is a table of :func:`persona_reply_ingest`.  Only pairs of post and
        persona without a valid reply, landed or stored, are asked, each once.
        The replies are written before anything reads them.  A failed or invalid
        one leaves that score null; the next run asks again.
        """
        spark, keys = posts.sparkSession, [k for k, _ in self.panel]
        scores = [f"{k}_score" for k in keys]

        def with_scores(df: DataFrame, replies: DataFrame) -> DataFrame:
            named = replies.select("post_id", *[F.col(s).alias(f"_{s}") for s in scores])
            filled = {s: F.coalesce(s, f"_{s}") if s in df.columns else F.col(f"_{s}") for s in scores}
            return df.join(named, "post_id", "left").withColumns(filled).drop(*[f"_{s}" for s in scores])

        text = first_chars(compose_text("title", "body"), PERSONA_CHARS)
        known = posts.groupBy("post_id").agg(F.first(text).alias("text"))
        known = with_scores(with_scores(known, landed), persona_reply_ingest(self.store.read(), keys))
        missing = F.filter(F.array(*[F.when(F.col(s).isNull(), F.lit(i)) for i, s in enumerate(scores)]), lambda i: i.isNotNull())
        known.withColumn("missing", missing).write.mode("errorifexists").parquet(f"{out_dir}/known_judgements")
        known = spark.read.parquet(f"{out_dir}/known_judgements")

        ask = single_persona_udf(self.panel, self.factory, self.concurrency, self.instructions)
        asked = known.select("post_id", "text", F.explode("missing").alias("place")).withColumn("r", ask("place", "text"))
        names = F.array(*map(F.lit, keys))
        at = F.lit(asked_at or datetime.now(timezone.utc)).cast("timestamp")
        replies = asked.select("post_id", F.get(names, F.col("place")).alias("persona_key"), "r.status", "r.reply", at.alias("replied_at"))
        replies.write.mode("errorifexists").parquet(f"{out_dir}/new_replies")
        replies = spark.read.schema(PERSONA_REPLIES).parquet(f"{out_dir}/new_replies")
        self.store.apply(f"run-{uuid.uuid4().hex}", replies)
        judged = with_scores(known.select("post_id", *scores, F.size("missing").alias("new_calls")), persona_reply_ingest(replies, keys))
        return judged.withColumn("persona_divergence", divergence([F.col(s) for s in scores]))
