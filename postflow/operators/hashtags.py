"""Hashtag analytics over one row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import hashtags
from postflow.functions.time import hour_start
from postflow.schemas import HOUR_KEY


def post_hashtags(posts: DataFrame) -> DataFrame:
    """tweet_id, hashtags (in order, repeats kept), num_hashtags."""
    tags = hashtags(F.col("text"))
    return posts.select("tweet_id", tags.alias("hashtags"), F.size(tags).cast("int").alias("num_hashtags"))


def hashtag_posts(posts: DataFrame, grain: list[str]) -> DataFrame:
    """Posts using each tag per ``grain`` group (a post counts once per tag)."""
    return (
        posts.select(*grain, F.explode(F.array_distinct(hashtags(F.col("text")))).alias("hashtag"))
        .groupBy(*grain, "hashtag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def top_per_group(counts: DataFrame, group: list[str], value: str, tie: str, k: int) -> DataFrame:
    """Ranks 1..k per group by ``value`` descending, ties by ``tie`` ascending.

    The filter next to ``row_number`` lets Spark limit each group before the
    shuffle (``WindowGroupLimit``), so a group with many candidates never
    sends them all to one task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def trailing_hours(hourly: DataFrame, key: str, value: str, hours: int = 24) -> DataFrame:
    """Add ``trailing_<hours>h``: the sum of ``value`` for the same ``key``
    over the hours h-(hours-1) .. h by wall-clock time (missing hours add 0).

    The window runs over hourly aggregates, so a key's partition holds at
    most one row per hour of the covered span.
    """
    epoch = F.unix_seconds(hour_start(*[F.col(c) for c in HOUR_KEY]))
    w = Window.partitionBy(key).orderBy(epoch).rangeBetween(-(hours - 1) * 3600, 0)
    return hourly.withColumn(f"trailing_{hours}h", F.sum(value).over(w))
