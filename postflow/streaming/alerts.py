"""Alerts while posts arrive: countries named far more often than in the week before.

A batch adds the posts that it has to the stored mentions, counts the hours that it
touched anew, and judges them and all later hours, whose week before may have changed.
Mentions and counts are kept in levels, as sets and as greatest counts, so replaying a
batch changes nothing, and neither does the order of lines.

Alerts go into a log with a folder per batch.  A batch logs only what no earlier one has, and
writes its own folder over when it is replayed, so that nobody is alerted twice.  An alert
that late lines take back stays in the log; :func:`country_alerts` gives what holds now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.lexicon import inline_names, whole_word_matches
from postflow.operators.lines import parse_lines
from postflow.sources.tables import path_exists
from postflow.streaming.stateful import batch_dir, for_each_batch, store_best

WEEK = 168
#: Fewer posts than this never make an alert.
LEAST_POSTS = 3
DEVIATIONS = 3
ALERT = "received_hour timestamp, country string, posts long, mean double, deviation double"
_COUNTS = "received_hour timestamp, country string, posts long"


def received_mentions(lines: DataFrame, names: list[str]) -> DataFrame:
    """received_hour, country and tweet_id of every mention, and a row without a country for every hour with lines."""
    parsed = parse_lines(lines, keep=["received_at"]).where("received_at IS NOT NULL")
    countries = F.when(F.col("tweet_id").isNotNull(), whole_word_matches(F.col("text"), names))
    none = F.array(F.lit(None).cast("string"))
    rows = parsed.select(F.date_trunc("hour", "received_at").alias("received_hour"), "tweet_id",
                         F.explode(F.concat(none, F.coalesce(countries, F.array().cast("array<string>")))).alias("country"))
    return rows.select("received_hour", "country", F.when(F.col("country").isNotNull(), F.col("tweet_id")).alias("tweet_id")).distinct()


def _count(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("received_hour", "country").agg(F.count("tweet_id").alias("posts"))


def _greatest(counts: DataFrame) -> DataFrame:
    """Posts of an hour only grow, so the greatest count is the latest."""
    return counts.groupBy("received_hour", "country").agg(F.max("posts").alias("posts"))


def unusual_hours(counts: DataFrame) -> DataFrame:
    """Hours in which a country has at least 3 posts and more than 3 standard deviations above its mean of the week before.

    Hours without posts count as 0.  The comparison is made in whole numbers.
    """
    def whole(c: F.Column) -> F.Column:
        return c.cast("decimal(18,0)")

    epoch = F.unix_seconds("received_hour")
    week = Window.partitionBy("country").orderBy(epoch).rangeBetween(-WEEK * 3600, -1)
    total = F.coalesce(F.sum("posts").over(week), F.lit(0))
    squares = F.coalesce(F.sum(whole(F.col("posts")) * whole(F.col("posts"))).over(week), F.lit(0))
    judged = counts.where("country IS NOT NULL").withColumn("total", total).withColumn("squares", squares)
    spread = F.col("squares") * WEEK - whole(F.col("total")) * whole(F.col("total"))
    above = whole(F.col("posts") * WEEK - F.col("total"))
    return judged.where((F.col("posts") >= LEAST_POSTS) & (above > 0) & (above * above > spread * DEVIATIONS**2)).select(
        "received_hour", "country", "posts", (F.col("total") / WEEK).alias("mean"),
        (F.sqrt(spread.cast("double")) / WEEK).alias("deviation"))


def _after_first_week(alerts: DataFrame, counts: DataFrame) -> DataFrame:
    """Without the hours whose week before reaches back beyond the first line."""
    first = counts.agg(F.min("received_hour")).first()[0]
    return alerts.where(F.col("received_hour") >= F.lit(first) + F.expr(f"INTERVAL {WEEK} HOURS"))


def watch_countries(lines: DataFrame, lexicon: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep mentions, counts and the log of alerts below ``root`` up to date with a stream of lines."""
    names = inline_names(lexicon)

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = received_mentions(batch, names).checkpoint()
        first, last = new.agg(F.min("received_hour"), F.max("received_hour")).first()
        if first is None:
            return
        store_best(new, f"{root}/mentions", batch_id, DataFrame.distinct)
        hours = new.select("received_hour").distinct()
        touched = spark.read.schema(new.schema).parquet(f"{root}/mentions").where(
            F.col("received_hour").between(first, last)).join(hours, "received_hour", "left_semi")
        store_best(_count(touched.distinct()), f"{root}/counts", batch_id, _greatest)

        counts = _greatest(spark.read.schema(_COUNTS).parquet(f"{root}/counts"))
        recent = counts.where(F.col("received_hour") >= F.lit(first) - F.expr(f"INTERVAL {WEEK} HOURS"))
        alerts = _after_first_week(unusual_hours(recent).where(F.col("received_hour") >= first), counts)
        log = f"{root}/log"
        if path_exists(spark, log):
            earlier = spark.read.schema(f"{ALERT}, batch long").parquet(log).where(F.col("batch") < batch_id)
            alerts = alerts.join(earlier, ["received_hour", "country"], "left_anti")
        alerts.coalesce(1).write.mode("overwrite").parquet(batch_dir(log, batch_id))

    return for_each_batch(lines, judge, checkpoint, **kw)


def country_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts that hold for the lines seen so far."""
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], ALERT)
    counts = _greatest(spark.read.schema(_COUNTS).parquet(f"{root}/counts"))
    return _after_first_week(unusual_hours(counts), counts)
