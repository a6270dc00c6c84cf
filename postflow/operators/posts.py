"""Picking one version of a post and one state of an author.

Both are "greatest row per key" reductions written as ``max`` over a struct
whose leading fields are the ordering.  Spark orders structs field by field
with NULL lowest, which is exactly the rule these tables need, and ``max`` is
combined map-side before the shuffle, so a hot key (a busy author, a post
landed many times) never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import hour_key
from postflow.schemas import HOUR_KEY

#: Which version of a post wins: most likes, replies, quotes, then the
#: greatest text, author and time.
POST_VERSION_ORDER = ["like_count", "reply_count", "quote_count", "text", "author_id", "created_at"]

#: Which landing row gives an author's state in an hour: the latest post,
#: then the greatest counters and attributes.
AUTHOR_STATE_ORDER = [
    "created_at",
    "tweet_id",
    "like_count",
    "reply_count",
    "quote_count",
    "author_followers_count",
    "author_tweet_count",
    "author_username",
    "verified",
]


def pick_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (NULL lowest).

    Columns in ``carry`` ride along (they are compared last, so ties in
    ``order`` still resolve deterministically).
    """
    fields = [c for c in list(order) + list(carry) if c not in keys]
    fields = list(dict.fromkeys(fields))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def latest_post_versions(landing: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per post id: its best version, with the hour key of its time.

    Rows without an id or a time are not posts.  Columns: tweet_id,
    author_id, text, created_at, like_count, reply_count, quote_count, the
    ``carry`` columns, year, month, day, hour.
    """
    valid = landing.where(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())
    best = pick_greatest(valid, ["tweet_id"], POST_VERSION_ORDER, carry)
    return best.select(
        "tweet_id",
        "author_id",
        "text",
        "created_at",
        "like_count",
        "reply_count",
        "quote_count",
        *[c for c in carry if c not in POST_VERSION_ORDER],
        *hour_key(F.col("created_at")),
    )


def author_hour_states(landing: DataFrame) -> DataFrame:
    """One row per (author_id, hour key): the author's state in that hour.

    Only rows with an author and an hour key count.  Columns: the author
    dimension's (author_id, author_username, verified, author_followers_count,
    author_following_count, year, month, day, hour).
    """
    valid = landing.where(
        F.col("author_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("day").isNotNull() & F.col("hour").isNotNull()
    )
    best = pick_greatest(valid, ["author_id", *HOUR_KEY], AUTHOR_STATE_ORDER, ["author_following_count"])
    return best.select(
        "author_id",
        "author_username",
        "verified",
        "author_followers_count",
        "author_following_count",
        *HOUR_KEY,
    )
