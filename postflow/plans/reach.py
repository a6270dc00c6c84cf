"""Distinct posts and authors of any period, from one small summary per hour.

An author who is active in several hours counts once, so hourly counts can't be
added up.  Sketches can: the union of two hours' sketches is the sketch of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.config import new_run_dir
from postflow.plans.common import session, table
from postflow.schemas import HOUR_KEY

#: Logarithm of the size of a sketch.  At 14, estimates are off by 0.8 % on average, and a sketch takes up to 16 KB.
PRECISION = 14


def hourly_reach(landing: DataFrame) -> DataFrame:
    """starts_at, posts and authors (sketches of the distinct ids) of every real hour with a row."""
    at = F.try_make_timestamp(*[F.col(c) for c in HOUR_KEY], F.lit(0), F.lit(0))
    return landing.select(at.alias("starts_at"), "tweet_id", "author_id").where("starts_at IS NOT NULL").groupBy("starts_at").agg(
        F.hll_sketch_agg("tweet_id", PRECISION).alias("posts"), F.hll_sketch_agg("author_id", PRECISION).alias("authors"))


def reach_by_period(hours: DataFrame) -> DataFrame:
    """period, starts_on, hours, posts_estimate and authors_estimate of every day, week (from Monday) and month.

    ``hours`` are the stored summaries of :func:`hourly_reach`, which hold an hour once.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "starts_at")).alias("starts_on"))
                        for p in ("day", "week", "month")])

    def estimate(sketches: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("bigint").alias(f"{sketches}_estimate")

    return hours.withColumn("p", F.explode(periods)).groupBy("p.period", "p.starts_on").agg(
        F.count(F.lit(1)).alias("hours"), estimate("posts"), estimate("authors"))


def approx_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of every landed hour, then read the periods from the summaries alone."""
    session(spark)
    path = new_run_dir(spark, "hourly-reach")
    hourly_reach(table(spark, tables_dir, "landing_posts")).write.parquet(path)
    return reach_by_period(spark.read.parquet(path))
