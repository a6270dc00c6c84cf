"""The author dimension as validity intervals, and lookups of an author's state at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from postflow.functions.time import parse_post_time
from postflow.operators.pages import first_in_page, page_posts
from postflow.plans.common import session, table
from postflow.plans.dimensions import AUTHORS, load_authors_exact, replace_dimension, seeded_warehouse
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, HOUR_KEY
from postflow.sources.tables import read_pages

HISTORY = "author_dimension_history"
ATTRIBUTES = ["author_username", "verified", "author_followers_count", "author_following_count"]

#: The stored history is partitioned by a hash of the author, so a load rewrites only parts with changes.
PARTS = 64
HISTORY_TABLE = StructType(
    [AUTHOR_DIM[c] for c in ("author_id", *ATTRIBUTES)]
    + [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()),
       StructField("part", IntegerType())]
)


def state_intervals(dimension: DataFrame) -> DataFrame:
    """Versions of each author's attributes from one state per author and hour.

    A version starts where an attribute differs from the state before and ends,
    exclusive, where the next starts.  Rows without a real hour are left out.
    """
    at = F.try_make_timestamp(*[F.col(c) for c in HOUR_KEY], F.lit(0), F.lit(0))
    by_time = Window.partitionBy("author_id").orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    states = dimension.withColumn("valid_from", at).where(F.col("valid_from").isNotNull())
    starts = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_time))).where(~F.col("_same"))
    return starts.select("author_id", *ATTRIBUTES, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def update_author_history(wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Load ``landing`` into the exact author dimension and bring the stored history in line with it.

    Versions follow from the dimension's states, so an hour that arrives late
    corrects the versions around it.  Only parts of the history whose versions
    changed are rewritten.
    """
    versions = state_intervals(load_authors_exact(wh, landing)).withColumn(
        "part", F.pmod(F.xxhash64("author_id"), F.lit(PARTS)).cast("int")).checkpoint()
    wh.ensure_table(HISTORY, HISTORY_TABLE, ["part"])
    replace_dimension(wh, versions, HISTORY, ["part"])
    return versions.drop("part")


def author_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = seeded_warehouse(spark, tables_dir, AUTHORS)
    return update_author_history(wh, table(spark, tables_dir, "landing_posts"))


def versions_at(events: DataFrame, history: DataFrame) -> DataFrame:
    """``events`` (author_id, created_at and more) with the author's version at that time as ``version``, or NULL.

    Events and versions are put in one order of time, and every event takes the
    last version before it.  This happens day by day, each day starting with the
    version that the days before it leave, so neither an author with many posts
    nor one with many versions meets in one task.
    """
    version = F.struct(*ATTRIBUTES)
    day = F.to_date("_at")
    starts = history.select("author_id", F.col("valid_from").alias("_at"), version.alias("_version")).withColumn("_day", day)
    dated = F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    rows = events.where(dated).select(
        "author_id", F.col("created_at").alias("_at"), F.struct(*events.columns).alias("_event"))
    rows = rows.withColumn("_day", day).unionByName(starts, allowMissingColumns=True)

    days = rows.groupBy("author_id", "_day").agg(
        F.max(F.when(F.col("_version").isNotNull(), F.struct("_at", "_version"))).alias("_last"))
    earlier = Window.partitionBy("author_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("author_id").alias("_author"), F.col("_day").alias("_date"),
                       F.last("_last", ignorenulls=True).over(earlier)["_version"].alias("_before"))
    # Of equal times, the version comes first: it holds from its very start.
    so_far = Window.partitionBy("author_id", "_day").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    found = rows.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
    found = found.join(days, (F.col("author_id") == F.col("_author")) & (F.col("_day") == F.col("_date")))
    found = found.select("_event.*", F.coalesce("_version", "_before").alias("version"))
    return found.unionByName(events.where(~dated), allowMissingColumns=True)


def complete_authors(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Every collected post with its author's attributes, from its own page or else from ``history`` at its time."""
    user = first_in_page(F.col("includes.users"), "id", F.col("post.author_id"))
    posts = page_posts(pages).select(
        "page_id", "position", F.col("post.id").alias("tweet_id"),
        parse_post_time(F.col("post.created_at")).alias("created_at"),
        F.col("post.author_id").alias("author_id"), user.alias("_user"),
    )
    in_page = F.col("_user").isNotNull()
    of_user = ["_user.username", "_user.verified", "_user.public_metrics.followers_count",
               "_user.public_metrics.following_count"]
    keys = ["page_id", "position", "tweet_id", "created_at", "author_id"]
    complete = posts.where(in_page).select(
        *keys, *[F.col(u).alias(c) for u, c in zip(of_user, ATTRIBUTES)], F.lit("page").alias("author_source"))
    found = versions_at(posts.where(~in_page).select(*keys), history)
    return complete.unionByName(found.select(
        *keys, *[F.col(f"version.{c}").alias(c) for c in ATTRIBUTES],
        F.when(F.col("version").isNotNull(), "history").otherwise("none").alias("author_source")))


def complete_collected_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = author_dimension_history(spark, tables_dir)
    return complete_authors(read_pages(spark, tables_dir), history)
