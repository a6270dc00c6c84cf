"""Running the warehouse: repair of landing, what a refresh loses, and the full scheduled build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.mentions import literal_mentions
from postflow.operators.pages import flatten_pages, latest_collected, with_wire_line
from postflow.plans.common import session, table
from postflow.plans.dimensions import (
    AUTHORS,
    POSTS,
    load_authors_exact,
    load_authors_literal,
    load_posts_exact,
    load_posts_literal,
    growing_warehouse,
)
from postflow.plans.landing import totals_metrics, user_activity, user_posts
from postflow.plans.pages import media_dim, place_dim
from postflow.plans.refresh import import_landing
from postflow.plans.warehouse import Warehouse
from postflow.schemas import HOUR_KEY
from postflow.sources.sinks import write_lines, write_partitioned
from postflow.sources.tables import read_pages, table_path
from postflow.streaming.landing import land_lines, read_landed, read_line_stream, run_to_end


def append_missing_posts(pages: DataFrame, landing_path: str) -> DataFrame:
    """Append to landing the collected posts whose id never landed; returns the appended rows.

    Existing files stay as they are, and a second run appends nothing.
    """
    landed = read_landed(pages.sparkSession, landing_path).select("tweet_id").distinct()
    missing = latest_collected(pages).join(landed, "tweet_id", "left_anti").checkpoint()
    write_partitioned(missing, landing_path, "append")
    return missing


def backfill_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = Warehouse.create(spark, "backfill")
    import_landing(table(spark, tables_dir, "landing_posts"), wh.path("landing"))
    return append_missing_posts(read_pages(spark, tables_dir), wh.path("landing"))


def losses(landing: DataFrame, posts: DataFrame, authors: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per hour, the landed posts and the first step at which each drops out of the literal fact."""
    key = ["tweet_id", *HOUR_KEY]
    known = authors.select("author_id", *HOUR_KEY).distinct().withColumn("_known", F.lit(True))
    stored = posts.select("author_id", *key).distinct().join(known, ["author_id", *HOUR_KEY], "left").groupBy(*key).agg(
        F.coalesce(F.max("_known"), F.lit(False)).alias("_author"))
    hours = literal_mentions(posts, lexicon).select(*HOUR_KEY).distinct().withColumn("_country", F.lit(True))
    landed = landing.select(*key).dropna().distinct().join(stored, key, "left").join(hours, HOUR_KEY, "left")
    step = (F.when(F.col("_author").isNull(), "not_stored").when(~F.col("_author"), "no_author")
            .when(F.col("_country").isNull(), "no_country").otherwise("in_fact"))
    return landed.withColumn("_step", step).groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("landed"),
        *(F.count_if(F.col("_step") == s).alias(s) for s in ("not_stored", "no_author", "no_country", "in_fact")),
    )


def refresh_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one literal refresh of the stored dimensions leaves out of the hourly fact."""
    session(spark)
    wh = growing_warehouse(spark, tables_dir, AUTHORS, POSTS)
    landing = table(spark, tables_dir, "landing_posts")
    load_authors_literal(wh, landing)
    load_posts_literal(wh, landing)
    return losses(landing, wh.read(POSTS), wh.read(AUTHORS), table(spark, tables_dir, "country_lexicon"))


def hourly_totals(posts: DataFrame, places: DataFrame, media: DataFrame) -> DataFrame:
    """The dashboard's totals for every hour with a post."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    # Per author first, so that a busy hour is reduced before it meets in one task.
    per_author = posts.groupBy(*HOUR_KEY, "author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *(total(c).alias(c) for c in ("like_count", "reply_count", "quote_count")))
    totals = per_author.groupBy(*HOUR_KEY).agg(
        total("posts").alias("posts"), F.count("author_id").alias("authors"), total("like_count").alias("likes"),
        total("reply_count").alias("replies"), total("quote_count").alias("quotes"))
    for rows, key, name in ((places, "place_id", "places"), (media, "media_id", "attachments")):
        counts = rows.select(*HOUR_KEY, key).distinct().groupBy(*HOUR_KEY).agg(F.count(key).alias(name))
        totals = totals.join(counts, HOUR_KEY, "left").fillna(0, [name])
    return totals


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From saved pages to landing, four dimensions and three facts; returns the dashboard's hourly totals."""
    session(spark)
    wh = Warehouse.create(spark)
    landing_path = table_path(wh.root, "landing_posts")  # the fact jobs read it as a table of this folder
    write_lines(with_wire_line(flatten_pages(read_pages(spark, tables_dir))), "value", wh.path("lines"))
    lines = read_line_stream(spark, wh.path("lines"), fmt="text")
    run_to_end(land_lines(lines, landing_path, wh.path("checkpoints/landing")))
    landing = read_landed(spark, landing_path)
    posts = load_posts_exact(wh, landing)
    load_authors_exact(wh, landing)
    places = place_dim(spark, tables_dir, wh.path("place_dimension"))
    media = media_dim(spark, tables_dir, wh.path("media_dimension"))
    for name, fact in (("user_activity", user_activity), ("user_posts", user_posts), ("totals", totals_metrics)):
        write_partitioned(fact(spark, wh.root), wh.path(name))
    return hourly_totals(posts, places, media)
