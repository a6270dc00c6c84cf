"""Saved search-response pages: flattening and the page-level dimensions.

Lookups (a post's author, a post's place) search the post's own page with
array functions, so each page is processed where it is read, with no join
and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.records import encode_record
from postflow.functions.text import contains_word
from postflow.functions.time import format_wire_time, hour_key, parse_post_time
from postflow.operators.names import names_in_texts
from postflow.schemas import RECORD_FIELDS

#: Columns of a flattened post record, in output order.
FLAT_COLUMNS = [
    "page_id",
    "tweet_id",
    "text",
    "created_at",
    "like_count",
    "reply_count",
    "quote_count",
    "author_id",
    "author_username",
    "verified",
    "author_followers_count",
    "author_following_count",
    "author_tweet_count",
    "lang",
]


def page_posts(pages: DataFrame) -> DataFrame:
    """One row per element of ``data``: page columns, ``position`` (1-based),
    ``batch_size``, the element as ``post`` and the page's ``includes``.
    Pages with NULL or empty data give no row.
    """
    return pages.select(
        "page_id",
        "fetched_at",
        F.size("data").alias("batch_size"),
        "includes",
        F.posexplode("data").alias("_pos", "post"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def first_in_page(array: F.Column, field: str, value: F.Column) -> F.Column:
    """The first element of ``array`` whose ``field`` equals ``value``."""
    return F.try_element_at(F.filter(array, lambda e: e.getField(field) == value), F.lit(1))


def flatten_pages(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat post records: each post with the first user of its own page whose
    id equals the post's author_id (NULL author fields when none).  ``carry``
    names columns of :func:`page_posts` to put before them."""
    posts = page_posts(pages)
    user = first_in_page(F.col("includes.users"), "id", F.col("post.author_id"))
    return posts.select(
        *carry,
        "page_id",
        F.col("post.id").alias("tweet_id"),
        F.col("post.text").alias("text"),
        parse_post_time(F.col("post.created_at")).alias("created_at"),
        F.col("post.public_metrics.like_count").alias("like_count"),
        F.col("post.public_metrics.reply_count").alias("reply_count"),
        F.col("post.public_metrics.quote_count").alias("quote_count"),
        F.col("post.author_id").alias("author_id"),
        user.getField("username").alias("author_username"),
        user.getField("verified").alias("verified"),
        user.getField("public_metrics").getField("followers_count").alias("author_followers_count"),
        user.getField("public_metrics").getField("following_count").alias("author_following_count"),
        user.getField("public_metrics").getField("tweet_count").alias("author_tweet_count"),
        F.col("post.lang").alias("lang"),
    )


def with_wire_line(flat: DataFrame) -> DataFrame:
    """Add ``value``: the record as one JSON wire line."""
    return flat.withColumn("value", encode_record())


def latest_collected(pages: DataFrame) -> DataFrame:
    """One landing record per post id: its copy in the page fetched last (then
    the greatest page id), and there the first."""
    flat = flatten_pages(pages, carry=("fetched_at", "position")).where(F.col("tweet_id").isNotNull())
    record = F.struct(*[c for c in RECORD_FIELDS if c != "tweet_id"])
    latest = F.max(F.struct("fetched_at", "page_id", (-F.col("position")).alias("_first"), record.alias("record")))
    return flat.groupBy("tweet_id").agg(latest.alias("_l")).select("tweet_id", "_l.record.*").select(
        *RECORD_FIELDS, *hour_key(F.col("created_at")))


def search(flat: DataFrame, keyword: str, lang: str) -> DataFrame:
    """Posts in ``lang`` whose text has ``keyword`` as a whole word."""
    return flat.where((F.col("lang") == lang) & contains_word(F.col("text"), keyword))


def normalized_times(pages: DataFrame) -> DataFrame:
    posts = page_posts(pages)
    ts = parse_post_time(F.col("post.created_at"))
    return posts.select(
        "page_id",
        F.col("post.id").alias("tweet_id"),
        F.col("post.created_at").alias("raw_created_at"),
        ts.alias("created_at"),
        format_wire_time(ts).alias("created_at_text"),
        *hour_key(ts),
    )


def batch_tags(pages: DataFrame) -> DataFrame:
    return page_posts(pages).select(
        F.col("page_id").alias("batch_id"),
        "position",
        F.col("post.id").alias("tweet_id"),
        F.col("batch_size").cast("int").alias("batch_size"),
        "fetched_at",
    )


def place_rows(pages: DataFrame) -> DataFrame:
    """Distinct (place, hour) rows of posts tagged with a place found in
    their own page and with a readable time."""
    posts = page_posts(pages)
    ts = parse_post_time(F.col("post.created_at"))
    place = first_in_page(F.col("includes.places"), "id", F.col("post.geo.place_id"))
    return (
        posts.where(F.col("post.geo.place_id").isNotNull() & ts.isNotNull() & place.isNotNull())
        .select(
            place.getField("id").alias("place_id"),
            *[place.getField(c).alias(c) for c in ("name", "full_name", "country", "country_code", "place_type")],
            *hour_key(ts),
        )
        .distinct()
    )


def media_rows(pages: DataFrame) -> DataFrame:
    """Distinct (post, attachment, hour) rows."""
    posts = page_posts(pages)
    ts = parse_post_time(F.col("post.created_at"))
    return (
        posts.where(ts.isNotNull())
        .select(F.col("post.id").alias("tweet_id"), *hour_key(ts), F.explode("post.media").alias("m"))
        .select("tweet_id", F.col("m.media_id").alias("media_id"), F.col("m.kind").alias("kind"), "year", "month", "day", "hour")
        .distinct()
    )


def collected_posts(pages: DataFrame) -> DataFrame:
    """One row per post id: its first occurrence by (page_id, position).

    Columns: tweet_id, author_id, lang, conversation_id, in_reply_to_user_id,
    created_at (parsed), media, place_found and place_country (looked up in
    the post's own page before reducing).
    """
    posts = page_posts(pages).where(F.col("post.id").isNotNull())
    place = first_in_page(F.col("includes.places"), "id", F.col("post.geo.place_id"))
    first = F.min(
        F.struct(
            "page_id",
            "position",
            F.col("post.author_id").alias("author_id"),
            F.col("post.lang").alias("lang"),
            F.col("post.conversation_id").alias("conversation_id"),
            F.col("post.in_reply_to_user_id").alias("in_reply_to_user_id"),
            parse_post_time(F.col("post.created_at")).alias("created_at"),
            F.col("post.media").alias("media"),
            place.isNotNull().alias("place_found"),
            place.getField("country").alias("place_country"),
        )
    )
    return posts.groupBy(F.col("post.id").alias("tweet_id")).agg(first.alias("_f")).select(
        "tweet_id", "_f.*"
    ).drop("page_id", "position")


def gazetteer(pages: DataFrame) -> DataFrame:
    """name and country: what every place in the pages is called, by its own name or its country's, in lower case."""
    places = pages.select(F.explode("includes.places").alias("p")).select("p.name", "p.country").where(F.trim("country") != "")
    return places.select(F.explode(F.array("name", "country")).alias("name"), "country").where(F.trim("name") != "").select(
        F.lower("name").alias("name"), "country").distinct()


def located_posts(pages: DataFrame) -> DataFrame:
    """tweet_id, countries and source of every collected post id, from its first occurrence.

    A post that is tagged with a place of its page has that place's country
    (source ``place``).  Otherwise it has all countries of the places that its text
    names (``text``), or none (``none``).
    """
    place = first_in_page(F.col("includes.places"), "id", F.col("post.geo.place_id"))
    first = F.min(F.struct("page_id", "position", F.col("post.text").alias("text"), place.getField("country").alias("country")))
    posts = page_posts(pages).where(F.col("post.id").isNotNull()).groupBy(F.col("post.id").alias("tweet_id")).agg(
        first.alias("f")).select("tweet_id", "f.text", "f.country")
    tagged = F.coalesce(F.trim("country") != "", F.lit(False))
    names = gazetteer(pages)
    found = names_in_texts(posts.where(~tagged).select("tweet_id", "text"), names.select("name").distinct(), "tweet_id")
    countries = found.select("tweet_id", F.explode_outer("found").alias("name")).join(names, "name", "left").groupBy(
        "tweet_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    return posts.where(tagged).select("tweet_id", F.array("country").alias("countries"), F.lit("place").alias("source")).unionByName(
        countries.select("tweet_id", "countries", F.when(F.size("countries") > 0, "text").otherwise("none").alias("source")))
