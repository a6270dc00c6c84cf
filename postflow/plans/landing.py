"""Jobs over the landing table: post, author, hashtag and quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import contains_word, hashtag_count, hashtag_count_literal, text_length
from postflow.functions.time import hour_range_filter, lookback_window
from postflow.operators.authors import (
    activity,
    author_versions,
    engagement,
    follower_growth as follower_growth_op,
    incomplete_authors as incomplete_authors_op,
    landing_quality,
    latest_author_snapshot,
    post_version_changes as post_version_changes_op,
    merge_history,
    upsert_by_key,
)
from postflow.config import new_run_dir
from postflow.operators.dimensions import exact_author_dimension, exact_post_dimension, landing_post_hours
from postflow.operators.facts import exact_hourly_fact
from postflow.operators.hashtags import hashtag_posts, post_hashtags, top_per_group, trailing_hours
from postflow.operators.links import link_spread as link_spread_op
from postflow.operators.posts import author_hour_states, latest_post_versions
from postflow.operators.topics import country_topics as country_topics_op
from postflow.plans.common import session, table
from postflow.sources.tables import read_if_exists
from postflow.schemas import FACT_COLUMNS, HOUR_KEY

#: The run time the look-back jobs use unless given another.
DEFAULT_NOW = dt.datetime(2026, 3, 20, 12, 0, 0)


def _posts(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    return latest_post_versions(table(spark, tables_dir, "landing_posts"), carry)


def text_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct text: length, literal and corrected hashtag counts."""
    session(spark)
    texts = table(spark, tables_dir, "landing_posts").select("text").where(F.col("text").isNotNull()).distinct()
    return texts.select(
        "text",
        text_length(F.col("text")).cast("int").alias("text_length"),
        hashtag_count_literal(F.col("text")).cast("int").alias("hashtag_count_literal"),
        hashtag_count(F.col("text")).cast("int").alias("hashtag_count"),
    )


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return post_hashtags(_posts(spark, tables_dir))


def hashtag_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return hashtag_posts(_posts(spark, tables_dir), HOUR_KEY)


def top_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    posts = _posts(spark, tables_dir).withColumn("date", F.to_date("created_at"))
    ranked = top_per_group(hashtag_posts(posts, ["date"]), ["date"], "posts", "hashtag", 10)
    return ranked.select("date", "rank", "hashtag", "posts")


def hashtag_trend_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    hourly = hashtag_posts(_posts(spark, tables_dir), HOUR_KEY)
    return trailing_hours(hourly, "hashtag", "posts", 24).select(
        *HOUR_KEY, "hashtag", "posts", F.col("trailing_24h").cast("bigint").alias("trailing_24h")
    )


def keyword_share_per_hour(spark: SparkSession, tables_dir: str, keyword: str = "egypt") -> DataFrame:
    session(spark)
    posts = _posts(spark, tables_dir)
    return posts.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(contains_word(F.col("text"), keyword)).alias("matching"),
    ).withColumn("share", F.col("matching").cast("double") / F.col("posts"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    posts = _posts(spark, tables_dir).where(F.col("author_id").isNotNull())
    return activity(posts, ["author_id", *HOUR_KEY])


def user_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: counters, their total, and the author's state in its hour."""
    session(spark)
    landing = table(spark, tables_dir, "landing_posts")
    posts = latest_post_versions(landing)
    states = author_hour_states(landing).select(
        "author_id", *HOUR_KEY, "author_username", "verified", "author_followers_count"
    )
    return posts.join(states, ["author_id", *HOUR_KEY], "left").select(
        "tweet_id", "author_id", *HOUR_KEY, "like_count", "reply_count", "quote_count",
        engagement().alias("engagement"), "author_username", "verified", "author_followers_count",
    )


def totals_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    posts = _posts(spark, tables_dir, carry=["verified"])
    # Per author first, so the distinct count is a plain one.
    per_author = activity(posts.withColumn("_v", F.col("verified").cast("int")), [*HOUR_KEY, "author_id"], verified="_v")
    return per_author.groupBy(*HOUR_KEY).agg(
        F.count("author_id").alias("authors"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("posts", "likes", "replies", "quotes", "verified_posts")),
    ).select(*HOUR_KEY, "posts", "authors", "likes", "replies", "quotes", "verified_posts")


def latest_post_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    latest = _posts(spark, tables_dir).groupBy(*HOUR_KEY).agg(
        F.max(F.struct("created_at", "tweet_id", "author_id")).alias("_l")
    )
    return latest.select(*HOUR_KEY, "_l.tweet_id", "_l.created_at", "_l.author_id")


def top_authors_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    posts = _posts(spark, tables_dir).where(F.col("author_id").isNotNull())
    per_author = posts.groupBy(F.to_date("created_at").alias("date"), "author_id").agg(
        F.sum(engagement()).cast("bigint").alias("engagement"), F.count(F.lit(1)).alias("posts")
    )
    return top_per_group(per_author, ["date"], "engagement", "author_id", 5).select(
        "date", "rank", "author_id", "engagement", "posts"
    )


def author_latest_snapshot(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every author's current state, upserted into a table keyed by author
    (new authors inserted, known ones replaced)."""
    session(spark)
    snapshot = latest_author_snapshot(table(spark, tables_dir, "landing_posts")).checkpoint()
    path = table_path or new_run_dir(spark, "author-snapshot")
    stored = read_if_exists(spark, path)
    upsert_by_key(stored, snapshot, "author_id").checkpoint().write.mode("overwrite").parquet(path)
    return snapshot


def author_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Username and verified history of every author, merged into a history table.

    Without a table at ``table_path`` this is the history of all rows.  Else
    the landing rows must be newer than those of earlier runs: open versions
    are closed and new ones added."""
    session(spark)
    history = author_versions(table(spark, tables_dir, "landing_posts"))
    path = table_path or new_run_dir(spark, "author-history")
    stored = read_if_exists(spark, path)
    if stored is not None:
        history = merge_history(stored, history)
    history = history.checkpoint()
    history.write.mode("overwrite").parquet(path)
    return history


def follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return follower_growth_op(table(spark, tables_dir, "landing_posts"))


def post_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return post_version_changes_op(table(spark, tables_dir, "landing_posts"))


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return landing_quality(table(spark, tables_dir, "landing_posts"))


def incomplete_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return incomplete_authors_op(table(spark, tables_dir, "author_dimension"), table(spark, tables_dir, "landing_posts"))


def filter_lookback(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Landing rows with start <= created_at < end of the look-back window.

    The hour-key predicate only names partition columns, so on a
    hour-partitioned landing folder Spark skips every partition outside the
    window (keeping the default partition, whose rows have no hour key but
    may have a time); on a single file it still prunes row groups by
    statistics.
    """
    session(spark)
    start, end = lookback_window(now)
    landing = table(spark, tables_dir, "landing_posts")
    unhoured = F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull() | F.col("hour").isNull()
    return landing.where(hour_range_filter(start, end) | unhoured).where(
        (F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))
    )


def lookback_hourly_fact(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The corrected hourly fact for the hours of the look-back window.

    Author states of an hour only need that hour's landing and stored rows,
    so those reads are cut to the window's hour partitions.  A post's best
    version may lie outside the window, so posts are restricted by id
    instead: every version of the ids that have a landing row or a stored
    row inside the window.  The ids are few next to landing, so Spark can
    filter the full scan with a broadcast semi join.
    """
    session(spark)
    start, end = lookback_window(now)
    window = hour_range_filter(start, end)
    in_time = (F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))
    landing = table(spark, tables_dir, "landing_posts")
    stored_posts = table(spark, tables_dir, "post_dimension")
    ids = (
        landing.where(in_time & F.col("tweet_id").isNotNull()).select("tweet_id")
        .union(stored_posts.where(window & F.col("tweet_id").isNotNull()).select("tweet_id"))
        .distinct()
    )
    posts = exact_post_dimension(
        landing.join(ids, "tweet_id", "left_semi"),
        stored_posts.join(ids, "tweet_id", "left_semi"),
        landing_post_hours(landing),
    ).where(window)
    authors = exact_author_dimension(landing.where(window), table(spark, tables_dir, "author_dimension").where(window))
    fact = exact_hourly_fact(posts, authors, table(spark, tables_dir, "country_lexicon"))
    return fact.where(window).select(*FACT_COLUMNS)


def approx_distinct_authors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per hour (1% target error)."""
    session(spark)
    rows = table(spark, tables_dir, "landing_posts").where(F.col("author_id").isNotNull())
    for c in HOUR_KEY:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("exact_posts"),
        F.approx_count_distinct("author_id", 0.01).alias("authors_estimate"),
    )


def approx_top_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top ten tags for trend dashboards, with ``posts_estimate``.

    Versions of a post may differ in text or time, so posts are first
    reduced to one version each; after that every (post, tag) is one row and
    the per-(day, tag) count is as cheap as a sketch, so the estimate is the
    exact count (it meets any error bound).  Each map task keeps only its
    local top ten per day before the shuffle (``WindowGroupLimit``).
    """
    session(spark)
    posts = _posts(spark, tables_dir).withColumn("date", F.to_date("created_at"))
    counts = hashtag_posts(posts, ["date"]).withColumnRenamed("posts", "posts_estimate")
    return top_per_group(counts, ["date"], "posts_estimate", "hashtag", 10).select(
        "date", "rank", "hashtag", "posts_estimate"
    )


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of post length per hour (GK sketch)."""
    session(spark)
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(text_length(F.col("text")), [0.5, 0.9, 0.99], 10000)
    return posts.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *HOUR_KEY, "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def link_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared link: who posted it first, how many followed, and how many at nearly the same time."""
    session(spark)
    return link_spread_op(_posts(spark, tables_dir))


def country_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a country is talked about: the words that set the posts naming it apart."""
    session(spark)
    return country_topics_op(_posts(spark, tables_dir), table(spark, tables_dir, "country_lexicon"))
