"""Words that set the posts of some hours apart from an asset's other posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import search_text
from moodtide.sources.catalog import broadcast_if_small


def telling_words(posts: DataFrame, hours: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per (asset, hour) of ``hours`` that its posts use most above the asset's usual share.

    ``posts`` has one row per asset and post with ``hour``, ``title`` and
    ``body``.  A word counts once per post.  ``lift`` is the share of the hour's
    posts with the word less the share of all the asset's posts with it; only
    positive lifts count, equal ones go to the smaller word.  Counts come per
    (asset, word, wanted hour) first, so a word that every post uses is summed
    up before it moves, and only words of wanted hours are ranked.
    """
    wanted = hours.select("asset", "hour").distinct().withColumn("wanted", F.col("hour"))
    marked = posts.join(broadcast_if_small(wanted), ["asset", "hour"], "left")
    sizes = marked.groupBy("asset", "wanted").agg(F.count(F.lit(1)).alias("posts"))
    words = F.array_distinct(F.split(F.trim(search_text("title", "body")), " "))
    used = marked.select("asset", "wanted", F.explode(words).alias("word")).where("word != ''")
    counts = used.groupBy("asset", "word", "wanted").agg(F.count(F.lit(1)).alias("hour_posts"))

    every = Window.partitionBy("asset", "word")
    counts = counts.withColumn("all_posts", F.sum("hour_posts").over(every)).where("wanted is not null")
    sizes = sizes.withColumn("total", F.sum("posts").over(Window.partitionBy("asset"))).where("wanted is not null")
    # Within an hour lifts have one denominator, so whole numbers order them exactly.
    above = F.col("hour_posts") * F.col("total") - F.col("all_posts") * F.col("posts")
    rated = counts.join(broadcast_if_small(sizes), ["asset", "wanted"]).withColumn("above", above).where("above > 0")
    best = Window.partitionBy("asset", "wanted").orderBy(F.desc("above"), "word")
    return rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "asset",
        F.col("wanted").alias("hour"),
        "rank",
        "word",
        "hour_posts",
        "all_posts",
        (F.col("hour_posts") / F.col("posts") - F.col("all_posts") / F.col("total")).alias("lift"),
    )
