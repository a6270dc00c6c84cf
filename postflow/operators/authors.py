"""Author- and post-level analytics over landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.posts import AUTHOR_STATE_ORDER
from postflow.schemas import HOUR_KEY


def engagement() -> F.Column:
    """likes + replies + quotes, NULL counted as 0."""
    return (
        F.coalesce(F.col("like_count").cast("bigint"), F.lit(0))
        + F.coalesce(F.col("reply_count").cast("bigint"), F.lit(0))
        + F.coalesce(F.col("quote_count").cast("bigint"), F.lit(0))
    )


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")


def activity(posts: DataFrame, grain: list[str], verified: str | None = None) -> DataFrame:
    """Posts and the likes, replies and quotes they drew per ``grain``; with
    ``verified`` (a 0/1 column), also how many posts have it."""
    more = [_sum0(verified).alias("verified_posts")] if verified else []
    return posts.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("posts"),
        _sum0("like_count").alias("likes"),
        _sum0("reply_count").alias("replies"),
        _sum0("quote_count").alias("quotes"),
        *more,
    )


def latest_author_snapshot(landing: DataFrame) -> DataFrame:
    """Every author's attributes from their most recent landed row.

    The username comes from the latest row that has one.  ``posts`` counts
    distinct post ids.
    """
    rows = landing.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    order = [F.col(c) for c in AUTHOR_STATE_ORDER]
    latest = F.max(F.struct(*order, F.col("author_following_count").alias("following")))
    named = F.max(F.when(F.col("author_username").isNotNull(), F.struct(*order)))
    agg = rows.groupBy("author_id").agg(
        latest.alias("_l"), named.alias("_n"), F.count_distinct("tweet_id").alias("posts")
    )
    return agg.select(
        "author_id",
        F.col("_n.author_username").alias("author_username"),
        F.col("_l.verified").alias("verified"),
        F.col("_l.author_followers_count").alias("author_followers_count"),
        F.col("_l.following").alias("author_following_count"),
        F.col("_l.author_tweet_count").alias("author_tweet_count"),
        F.col("_l.created_at").alias("last_seen"),
        "posts",
    )


def author_versions(landing: DataFrame) -> DataFrame:
    """Slowly changing history of (author_username, verified) per author.

    A version starts at an author's first row and wherever the pair differs
    from the previous row (by created_at, tweet_id, like_count, NULL lowest;
    rows tied on all three are ordered by the pair itself, so the order is
    total; NULL verified is its own value).  To keep a prolific author from landing in
    one task, rows are compared within (author, day) windows; the first row
    of a day is compared with the last row of the author's previous active
    day, taken from small per-day summaries.
    """
    rows = landing.where(
        F.col("author_id").isNotNull() & F.col("created_at").isNotNull() & F.col("author_username").isNotNull()
    ).select(
        "author_id",
        F.date_trunc("hour", "created_at").alias("_d"),
        F.struct("created_at", "tweet_id", "like_count").alias("_k"),
        F.struct("author_username", "verified").alias("_v"),
    )
    in_bucket = Window.partitionBy("author_id", "_d").orderBy("_k", "_v")
    rows = rows.withColumn("_prev", F.lag("_v").over(in_bucket))
    buckets = rows.groupBy("author_id", "_d").agg(F.max(F.struct("_k", "_v")).alias("_last"))
    by_bucket = Window.partitionBy("author_id").orderBy("_d")
    buckets = buckets.select("author_id", "_d", F.lag("_last._v").over(by_bucket).alias("_prev_bucket"))
    rows = rows.join(buckets, ["author_id", "_d"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    starts = rows.where(prev.isNull() | ~prev.eqNullSafe(F.col("_v")))
    per_author = Window.partitionBy("author_id").orderBy("_k", "_v")
    return starts.select(
        "author_id",
        F.row_number().over(per_author).cast("int").alias("version"),
        F.col("_v.author_username").alias("author_username"),
        F.col("_v.verified").alias("verified"),
        F.col("_k.created_at").alias("valid_from"),
        F.lead("_k.created_at").over(per_author).alias("valid_to"),
    )


def follower_growth(landing: DataFrame) -> DataFrame:
    """End-of-day followers per author and the change from the author's
    previous active day (NULL on the first)."""
    rows = landing.where(
        F.col("author_id").isNotNull() & F.col("created_at").isNotNull() & F.col("author_followers_count").isNotNull()
    )
    daily = rows.groupBy("author_id", F.to_date("created_at").alias("date")).agg(
        F.max(F.struct("created_at", "tweet_id", "author_followers_count")).alias("_l")
    ).select("author_id", "date", F.col("_l.author_followers_count").alias("followers"))
    w = Window.partitionBy("author_id").orderBy("date")
    return daily.withColumn(
        "change", F.col("followers").cast("bigint") - F.lag("followers").over(w).cast("bigint")
    )


def post_version_changes(landing: DataFrame) -> DataFrame:
    """Posts landed with two or more distinct counter triples."""
    triples = landing.where(F.col("tweet_id").isNotNull()).groupBy(
        "tweet_id", "like_count", "reply_count", "quote_count"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        triples.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("like_count").alias("min_likes"),
            F.max("like_count").alias("max_likes"),
            F.sum("_n").alias("rows"),
        )
        .where(F.col("versions") >= 2)
        .select("tweet_id", "versions", "min_likes", "max_likes",
                (F.col("max_likes") - F.col("min_likes")).alias("like_gain"), "rows")
    )


def landing_quality(landing: DataFrame) -> DataFrame:
    """One summary row: empty rows, missing time or id, exact repeats,
    versioned ids and rows without an hour key.

    Exact repeats need a grouping by every column; the per-id step then
    finds versioned ids, and a last global step adds everything up.
    """
    cols = landing.columns
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    unhoured = F.lit(False)
    for c in HOUR_KEY:
        unhoured = unhoured | F.col(c).isNull()
    distinct_rows = landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("tweet_id").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(all_null, F.col("_n")).otherwise(0)).alias("_all_null"),
        F.sum(F.when(~all_null & F.col("created_at").isNull(), F.col("_n")).otherwise(0)).alias("_null_time"),
        F.sum(F.when(~all_null & F.col("tweet_id").isNull(), F.col("_n")).otherwise(0)).alias("_null_id"),
        F.sum(F.when(unhoured, F.col("_n")).otherwise(0)).alias("_unhoured"),
    )

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_id.agg(
        total("_rows").alias("rows"),
        total("_all_null").alias("all_null_rows"),
        total("_null_time").alias("null_time_rows"),
        total("_null_id").alias("null_id_rows"),
        (total("_rows") - total("_distinct")).alias("repeated_rows"),
        F.count_if(F.col("tweet_id").isNotNull() & (F.col("_distinct") >= 2)).alias("versioned_ids"),
        total("_unhoured").alias("unhoured_rows"),
    )


def incomplete_authors(author_dim: DataFrame, landing: DataFrame) -> DataFrame:
    """Authors with stored rows lacking username or follower figures, how
    many such rows there are, and the username landing could repair them
    with."""
    incomplete = (
        F.col("author_username").isNull()
        | F.col("author_followers_count").isNull()
        | F.col("author_following_count").isNull()
    )
    stored = (
        author_dim.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count_if(incomplete).alias("incomplete_rows"), F.count_if(~incomplete).alias("complete_rows"))
        .where(F.col("incomplete_rows") > 0)
    )
    repair = (
        landing.where(
            F.col("author_id").isNotNull() & F.col("author_username").isNotNull() & F.col("created_at").isNotNull()
        )
        .groupBy("author_id")
        .agg(F.max(F.struct("created_at", "tweet_id", "author_username")).alias("_r"))
        .select("author_id", F.col("_r.author_username").alias("repair_username"))
    )
    return stored.join(repair, "author_id", "left").select(
        "author_id", "incomplete_rows", "complete_rows", "repair_username"
    )


def upsert_by_key(stored: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Insert new keys and replace existing ones with the incoming row."""
    if stored is None:
        return incoming
    return incoming.unionByName(stored.join(incoming.select(key), key, "left_anti"))


def merge_history(history: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge versions computed from newer rows into an existing history.

    ``newer`` holds :func:`author_versions` of rows later than everything in
    ``history``.  Per author, a first new version equal to the open stored
    version continues it; otherwise the open version is closed at the new
    version's start.  New versions are numbered after the stored ones.  Only
    each author's last stored version is joined, so the stored history is
    not regrouped.
    """
    last = history.groupBy("author_id").agg(
        F.max(F.struct("version", "author_username", "verified")).alias("_last")
    )
    new = newer.join(last, "author_id", "left")
    continues_open = (
        (F.col("version") == 1)
        & F.col("_last").isNotNull()
        & F.struct("author_username", "verified").eqNullSafe(F.struct("_last.author_username", "_last.verified"))
    )
    new = new.withColumn(
        "_continues", F.max(continues_open.cast("int")).over(Window.partitionBy("author_id")) == 1
    )
    # Where the open stored version now ends: the end of the version that
    # continues it, or the start of the first new version.
    closing = new.where(F.col("version") == 1).select(
        "author_id", F.when(F.col("_continues"), F.col("valid_to")).otherwise(F.col("valid_from")).alias("_to")
    )
    offset = F.coalesce(F.col("_last.version"), F.lit(0)) - F.col("_continues").cast("int")
    appended = new.where(~((F.col("version") == 1) & F.col("_continues"))).select(
        "author_id",
        (F.col("version") + offset).cast("int").alias("version"),
        "author_username",
        "verified",
        "valid_from",
        "valid_to",
    )
    open_rows = history.where(F.col("valid_to").isNull()).join(closing, "author_id", "left").select(
        "author_id", "version", "author_username", "verified", "valid_from", F.col("_to").alias("valid_to")
    )
    return history.where(F.col("valid_to").isNotNull()).unionByName(open_rows).unionByName(appended)
