"""Fact jobs: the hourly fact in both behaviours and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.config import new_run_dir
from postflow.operators.dimensions import exact_author_dimension, exact_post_dimension
from postflow.operators.facts import (
    exact_daily_fact,
    exact_hourly_fact,
    literal_hourly_fact,
    literal_hourly_metrics,
)
from postflow.operators.mentions import (
    country_counts,
    exact_mentions,
    literal_mentions,
    rank_countries,
    top_countries_with_ties,
    top_country,
)
from postflow.plans.common import reused, session, table, write_and_read_back
from postflow.schemas import FACT_COLUMNS, HOUR_KEY

FACT = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in HOUR_KEY]
    + [
        T.StructField("num_tweets", T.LongType()),
        T.StructField("num_verified", T.LongType()),
        T.StructField("total_text_length", T.LongType()),
        T.StructField("most_recent_tweet_id", T.StringType()),
        T.StructField("num_authors", T.LongType()),
        T.StructField("num_hashtags", T.LongType()),
        T.StructField("num_mentioned_country", T.LongType()),
        T.StructField("most_mentioned_country", T.StringType()),
    ]
)


def exact_inputs(spark: SparkSession, tables_dir: str):
    """Exact post dimension and author states from landing and the stored
    dimensions, plus the lexicon."""
    landing = table(spark, tables_dir, "landing_posts")
    posts = exact_post_dimension(landing, table(spark, tables_dir, "post_dimension"))
    authors = exact_author_dimension(landing, table(spark, tables_dir, "author_dimension"))
    return posts, authors, table(spark, tables_dir, "country_lexicon")


def write_literal_fact(posts: DataFrame, authors: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """Overwrite the fact at ``path`` with the literal hourly fact and read it back.

    Texts are matched with the lexicon once; both uses of the mentions share them.
    """
    columns = [*HOUR_KEY, "tweet_id", "num_countries", "most_mentioned_country"]
    with reused(literal_mentions(posts, lexicon).select(*columns)) as mentions:
        return write_and_read_back(literal_hourly_fact(posts, authors, lexicon, mentions), path, FACT)


def hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original hourly fact over the stored dimensions, written
    hour-partitioned (overwrite) and read back."""
    session(spark)
    return write_literal_fact(
        table(spark, tables_dir, "post_dimension"),
        table(spark, tables_dir, "author_dimension"),
        table(spark, tables_dir, "country_lexicon"),
        new_run_dir(spark, "hourly-fact"),
    )


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal fact's seven measures, one row per hour with a pair."""
    session(spark)
    posts = table(spark, tables_dir, "post_dimension")
    mentions = literal_mentions(posts, table(spark, tables_dir, "country_lexicon"))
    return literal_hourly_metrics(posts, table(spark, tables_dir, "author_dimension"), mentions).select(
        *FACT_COLUMNS[:11]
    )


def posts_with_author_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post row paired with every author row of its author and hour."""
    session(spark)
    posts = table(spark, tables_dir, "post_dimension").select(
        "tweet_id", "author_id", "text", "created_at", "like_count", *HOUR_KEY
    )
    authors = table(spark, tables_dir, "author_dimension").select(
        "author_id", *HOUR_KEY, "author_username", "verified", "author_followers_count"
    )
    return posts.join(authors, ["author_id", *HOUR_KEY], "inner").select(
        "tweet_id", "author_id", "text", "created_at", "like_count", *HOUR_KEY,
        "author_username", "verified", "author_followers_count",
    )


def country_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal mentions: one row per (post snapshot group, country)."""
    session(spark)
    return literal_mentions(table(spark, tables_dir, "post_dimension"), table(spark, tables_dir, "country_lexicon"))


def country_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return country_counts(country_mentions(spark, tables_dir))


def country_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return rank_countries(country_counts_per_hour(spark, tables_dir))


def top_country_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return top_countries_with_ties(country_counts_per_hour(spark, tables_dir))


def country_mentions_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word mentions over the exact post dimension, one row per post."""
    session(spark)
    posts, _, lexicon = exact_inputs(spark, tables_dir)
    return exact_mentions(posts, lexicon)


def top_country_per_hour_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return top_country(country_mentions_exact(spark, tables_dir), HOUR_KEY)


def hourly_fact_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected hourly fact, written hour-partitioned and read back."""
    session(spark)
    posts, authors, lexicon = exact_inputs(spark, tables_dir)
    fact = exact_hourly_fact(posts, authors, lexicon)
    return write_and_read_back(fact, new_run_dir(spark, "hourly-fact-exact"), FACT)


def daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    posts, authors, lexicon = exact_inputs(spark, tables_dir)
    return exact_daily_fact(posts, authors, lexicon)


def country_mentions_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts naming each country per day, per country, and in total.

    One pass explodes countries per post and ``rollup`` builds the first two
    levels; the total counts posts (not mentions), so it is a separate small
    aggregate over the same mentions.
    """
    session(spark)
    mentions = country_mentions_exact(spark, tables_dir).select(
        F.make_date("year", "month", "day").alias("date"), "countries"
    )
    per_country = (
        mentions.select(F.col("date"), F.explode("countries").alias("country"))
        .rollup("country", "date")
        .agg(F.count(F.lit(1)).alias("posts"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select(
            F.when(F.col("_g") == 0, F.lit("day_country")).otherwise(F.lit("country")).alias("level"),
            "date",
            "country",
            "posts",
        )
    )
    total = mentions.agg(F.count(F.lit(1)).alias("posts")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("country"),
        "posts",
    )
    return per_country.unionByName(total)


def country_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of distinct countries named in the same post.

    Pairs are formed inside each post's (small, sorted) country list, so no
    join or shuffle happens before the final count.
    """
    session(spark)
    mentions = country_mentions_exact(spark, tables_dir).where(F.col("num_countries") >= 2)
    pairs = mentions.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("countries"),
                    lambda a, i: F.transform(
                        F.slice(F.col("countries"), i + 2, F.size("countries")),
                        lambda b: F.struct(a.alias("country_a"), b.alias("country_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.country_a").alias("country_a"), F.col("p.country_b").alias("country_b")
    ).agg(F.count(F.lit(1)).alias("posts"))


def overwrite_fact(fact: DataFrame, path: str) -> DataFrame:
    """Replace whatever fact ``path`` holds with ``fact`` (every old
    partition goes), one file per hour (the fact has one row per hour and
    country), and read it back."""
    return write_and_read_back(fact.select(*FACT_COLUMNS), path, FACT, files_per_partition=1)


def exact_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected hourly fact rows, not written anywhere."""
    session(spark)
    posts, authors, lexicon = exact_inputs(spark, tables_dir)
    return exact_hourly_fact(posts, authors, lexicon)


def hourly_fact_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What switching from the literal to the exact fact changes, per hour
    and measure."""
    from postflow.operators.facts import compare_facts

    session(spark)
    literal = hourly_metrics(spark, tables_dir)
    return compare_facts(literal, exact_fact_rows(spark, tables_dir))
