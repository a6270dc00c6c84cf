"""Author and post dimension loads.

Two behaviours are offered.  The *literal* loads reproduce the original
incremental SQL exactly, including its known flaws (an incomplete author is
re-appended on every run; two versions of a new post both land).  The
*exact* loads rebuild hours from landing so that every (author, hour) and
every post id has one row and reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import hour_key
from postflow.operators.posts import POST_VERSION_ORDER, author_hour_states, pick_greatest
from postflow.schemas import AUTHOR_DIM_COLUMNS, HOUR_KEY, POST_DIM_COLUMNS


def author_candidates(landing: DataFrame) -> DataFrame:
    """Distinct author snapshots per hour (NULL counts as a value)."""
    return landing.select(*AUTHOR_DIM_COLUMNS).distinct()


def post_candidates(landing: DataFrame) -> DataFrame:
    """Distinct post snapshots per hour (NULL counts as a value)."""
    return landing.select(*POST_DIM_COLUMNS).distinct()


def incomplete_row() -> F.Column:
    """A stored author row lacking its username or a follower figure."""
    return (
        F.col("author_username").isNull()
        | F.col("author_followers_count").isNull()
        | F.col("author_following_count").isNull()
    )


def copies_of(rows: DataFrame) -> F.Column:
    """How many equal rows each row stands for: its ``copies`` if there is such a column, or else one."""
    return F.coalesce("copies", F.lit(1).cast("bigint")) if "copies" in rows.columns else F.lit(1).cast("bigint")


#: Copies that :func:`in_pieces` leaves together.
PIECE_COPIES = 1000


def in_pieces(rows: DataFrame) -> DataFrame:
    """The same copies in rows of at most ``PIECE_COPIES`` each, told apart by ``_piece``."""
    left = F.col("copies") - F.col("_piece") * PIECE_COPIES
    return (
        rows.withColumn("copies", copies_of(rows))
        .where("copies > 0")
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / PIECE_COPIES))))
        .withColumn("copies", F.least(left, F.lit(PIECE_COPIES)))
    )


def each_copy(pieces: DataFrame) -> DataFrame:
    """A row for every copy."""
    each = pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.drop("_copy", "_piece", "copies")


def new_or_incomplete_authors(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The literal author load: rows to append, equal ones as one row with their number in ``copies``.

    A candidate whose author_id matches no stored row is appended once.  A
    matched candidate is appended once per stored row of that author lacking
    username or follower figures, and not at all if there is none.  Hours
    and ``verified`` are not compared.

    The stored side, which may have ``copies`` too, is first reduced to one row
    per author (how many of its rows are incomplete), so the join is many-to-one
    and never multiplies rows.
    """
    per_author = (
        stored.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.sum(F.when(incomplete_row(), copies_of(stored)).otherwise(0)).alias("_incomplete"))
    )
    joined = candidates.join(per_author, "author_id", "left")
    copies = F.coalesce("_incomplete", F.lit(1).cast("bigint")).alias("copies")
    return joined.select(*AUTHOR_DIM_COLUMNS, copies).where("copies > 0")


def unseen_posts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The literal post load: candidates whose tweet_id is not stored.

    NULL ids match nothing, so they pass on every run.
    """
    stored_ids = stored.select("tweet_id").where(F.col("tweet_id").isNotNull())
    return candidates.join(stored_ids, "tweet_id", "left_anti").select(*POST_DIM_COLUMNS)


def landing_author_hours(landing: DataFrame) -> DataFrame:
    """Hour keys that have a valid author row in landing."""
    cond = F.col("author_id").isNotNull()
    for c in HOUR_KEY:
        cond = cond & F.col(c).isNotNull()
    return landing.where(cond).select(*HOUR_KEY).distinct()


def landing_post_hours(landing: DataFrame) -> DataFrame:
    """Hour keys (of created_at) that have a valid post row in landing."""
    return (
        landing.where(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())
        .select(*hour_key(F.col("created_at")))
        .distinct()
    )


def reduced_author_states(stored: DataFrame) -> DataFrame:
    """One stored row per author and hour (a NULL in the hour key counts as a value): the greatest by
    followers, following, username and verified.  Rows without an author go."""
    order = ["author_followers_count", "author_following_count", "author_username", "verified"]
    return pick_greatest(stored.where(F.col("author_id").isNotNull()), ["author_id", *HOUR_KEY], order)


def exact_author_dimension(landing: DataFrame, existing: DataFrame) -> DataFrame:
    """The corrected author dimension after a load.

    Hours with valid landing rows are rebuilt from landing (one state per
    author and hour).  Stored rows of other hours are kept, one per (author,
    hour): the greatest by followers, following, username, verified.
    """
    rebuilt = author_hour_states(landing)
    kept = reduced_author_states(existing.join(landing_author_hours(landing), HOUR_KEY, "left_anti"))
    return rebuilt.unionByName(kept.select(*AUTHOR_DIM_COLUMNS))


def exact_post_dimension(landing: DataFrame, existing: DataFrame, landing_hours: DataFrame | None = None) -> DataFrame:
    """The corrected post dimension after a load: one row per tweet_id.

    Posts with a valid landing row take their best landing version; stored
    rows of hours without valid landing rows are kept and reduced the same
    way; NULL ids are dropped.  Should an id appear in both, landing wins.
    ``landing_hours`` (the hours with valid landing rows) defaults to the
    hours of ``landing``; pass it when ``landing`` is a subset.
    """
    fresh = landing.where(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "tweet_id", "author_id", "text", "created_at", "like_count", "reply_count", "quote_count",
        *hour_key(F.col("created_at")), F.lit(1).alias("_from_landing"),
    )
    kept = (
        existing.where(F.col("tweet_id").isNotNull())
        .join(landing_post_hours(landing) if landing_hours is None else landing_hours, HOUR_KEY, "left_anti")
        .select(*POST_DIM_COLUMNS, F.lit(0).alias("_from_landing"))
    )
    both = fresh.unionByName(kept)
    best = pick_greatest(both, ["tweet_id"], ["_from_landing", *POST_VERSION_ORDER], HOUR_KEY)
    return best.select(*POST_DIM_COLUMNS)
