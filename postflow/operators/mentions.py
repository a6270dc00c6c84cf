"""Country mentions: which lexicon countries a post names.

*Literal* matching compares whole space-separated lower-cased tokens with
the names, so ``libya,`` or ``#libya`` never match and multi-word names never
can.  *Exact* matching finds names as whole words anywhere in the text,
multi-word names included, longest first.

Matching happens inside each row (``array_intersect`` or one regex), so the
text is never exploded into tokens and regrouped through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.lexicon import inline_names, is_short, lexicon_names, literal_matches, whole_word_matches
from postflow.functions.text import tokens
from postflow.operators.names import names_in_texts
from postflow.schemas import HOUR_KEY

_GROUP = [*HOUR_KEY, "tweet_id", "text"]


def literal_mention_groups(post_dim: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct (hour key, tweet_id, text) groups naming at least one country.

    Columns: year, month, day, hour, tweet_id, text, countries (sorted,
    distinct), num_countries.
    """
    if is_short(lexicon):
        matched = (
            post_dim.select(*_GROUP)
            .withColumn("countries", literal_matches(F.col("text"), inline_names(lexicon)))
            .where(F.size("countries") > 0)
            .dropDuplicates(_GROUP)
        )
    else:
        found = post_dim.select(*_GROUP, F.explode(tokens(F.col("text"))).alias("name")).join(lexicon_names(lexicon), "name")
        matched = found.groupBy(*_GROUP).agg(F.array_sort(F.collect_set("name")).alias("countries"))
    return matched.withColumn("num_countries", F.size("countries").cast("int"))


def literal_mentions(post_dim: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per (group, country named); the country column keeps the name
    ``most_mentioned_country`` the original job gave it.
    """
    groups = literal_mention_groups(post_dim, lexicon)
    return groups.select(
        *_GROUP, "countries", "num_countries", F.explode("countries").alias("most_mentioned_country")
    )


def country_counts(mention_rows: DataFrame, country_col: str = "most_mentioned_country") -> DataFrame:
    """Mention rows per (hour key, country) as ``mentions``."""
    return (
        mention_rows.groupBy(*HOUR_KEY, F.col(country_col).alias("country"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def rank_countries(counts: DataFrame) -> DataFrame:
    """Rank countries within each hour by descending mentions; ties share a
    rank and the next rank skips (1, 1, 3).  The window runs over per-hour
    counts (at most one row per country), never over raw posts.
    """
    w = Window.partitionBy(*HOUR_KEY).orderBy(F.col("mentions").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def top_countries_with_ties(counts: DataFrame) -> DataFrame:
    """Every country tied for the most mentions in its hour."""
    w = Window.partitionBy(*HOUR_KEY).orderBy(F.col("mentions").desc())
    return (
        counts.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select(*HOUR_KEY, F.col("country").alias("most_mentioned_country"))
    )


def exact_countries(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``countries``: distinct names mentioned as whole words, sorted.

    NULL text gives an empty array.  Posts have one row per tweet_id.
    """
    if not is_short(lexicon):
        return names_in_texts(posts, lexicon_names(lexicon), "tweet_id").withColumnRenamed("found", "countries")
    found = whole_word_matches(F.col("text"), inline_names(lexicon))
    return posts.withColumn("countries", F.coalesce(found, F.array().cast("array<string>")))


def exact_mentions(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per post naming a country: hour key, tweet_id, countries,
    num_countries.
    """
    return (
        exact_countries(posts, lexicon)
        .where(F.size("countries") > 0)
        .select(*HOUR_KEY, "tweet_id", "countries", F.size("countries").cast("int").alias("num_countries"))
    )


def top_country(mentions: DataFrame, grain: list[str]) -> DataFrame:
    """Per ``grain`` group: the country named by most posts, ties to the
    alphabetically first, with its count ``mention_count``.

    ``mentions`` has one row per post with a ``countries`` array.  Counting
    happens per (group, country), then one small aggregate per group picks
    the winner, so no window or sort over posts is needed.
    """
    per_country = (
        mentions.select(*grain, F.explode("countries").alias("country"))
        .groupBy(*grain, "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_country.groupBy(*grain).agg(F.min(F.struct((-F.col("n")).alias("neg"), "country")).alias("_b"))
    return best.select(
        *grain,
        F.col("_b.country").alias("most_mentioned_country"),
        (-F.col("_b.neg")).alias("mention_count"),
    )
