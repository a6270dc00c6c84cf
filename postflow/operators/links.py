"""How shared links spread, over one row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import links

#: The span in which authors count as posting a link at the same time, in microseconds.
SPAN = 60_000_000


def shared_links(posts: DataFrame) -> DataFrame:
    """link, tweet_id, author_id and created_at, once per post and link; posts without an author don't count."""
    return posts.where("author_id IS NOT NULL").select(
        F.explode(F.array_distinct(links(F.col("text")))).alias("link"), "tweet_id", "author_id", "created_at")


def peak_authors(uses: DataFrame) -> DataFrame:
    """Per link, the most distinct authors within any span of 60 seconds, start included and end excluded.

    An author is within the span that starts at s if one of their posts is at s or up to
    60 seconds later.  Each post thus stands for the starts between the author's post before
    it, or 60 seconds before it, and its own time; the peak is where most of these ranges
    overlap.  Starts are handled minute by minute, and a minute needs only its own posts and
    those of the next one, so a link that everybody shares is spread over many tasks.
    """
    at = F.unix_micros("created_at")
    minute = at - F.pmod(at, F.lit(SPAN))
    posted = uses.select("link", "author_id", at.alias("at"), F.explode(F.array(minute, minute - SPAN)).alias("minute")).distinct()
    before = F.lag("at").over(Window.partitionBy("link", "minute", "author_id").orderBy("at"))
    ranges = posted.select(
        "link", "minute",
        F.greatest(before + 1, F.col("at") - SPAN + 1, F.col("minute")).alias("first"),
        F.least(F.col("at") + 1, F.col("minute") + SPAN).alias("end"),
    ).where("first < end")
    steps = ranges.select("link", "minute", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("link", "minute", "s.at").agg(F.sum("s.step").alias("change"))
    authors = F.sum("change").over(Window.partitionBy("link", "minute").orderBy("at"))
    return changes.withColumn("authors", authors).groupBy("link").agg(F.max("authors").alias("peak_authors"))


def link_spread(posts: DataFrame) -> DataFrame:
    """Per link: its posts and authors, who posted it first and when, and :func:`peak_authors`.

    Posts at the same first moment are ordered by tweet_id.
    """
    uses = shared_links(posts)
    per_author = uses.groupBy("link", "author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min(F.struct("created_at", "tweet_id")).alias("first"))
    totals = per_author.groupBy("link").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"),
        F.min(F.struct("first", "author_id")).alias("first"))
    return totals.join(peak_authors(uses), "link").select(
        "link", "posts", "authors", F.col("first.first.created_at").alias("first_at"),
        F.col("first.author_id").alias("first_author_id"), "peak_authors")
