"""Words that set the posts naming a country apart from all other posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.lexicon import lexicon_names
from postflow.functions.text import words, without_links
from postflow.operators.mentions import exact_countries


def country_topics(posts: DataFrame, lexicon: DataFrame, most: int = 10) -> DataFrame:
    """Per country, up to ``most`` words by how much larger their share of its posts is than of the others.

    A word counts once per post.  Words of links and of the lexicon's own names are left
    out.  ``posts`` has one row per tweet_id; posts without text count as naming nothing.

    Posts are counted per country and word before anything is joined, so neither a
    frequent word nor a country that most posts name gathers posts in one task.
    """
    # Every post has the word '', which counts the posts themselves, and the country NULL, which counts all posts.
    found = F.coalesce(F.array_distinct(words(without_links(F.col("text")))), F.array().cast("array<string>"))
    counts = (
        exact_countries(posts.select("tweet_id", "text"), lexicon)
        .select(F.explode(F.concat(F.array(F.lit(None).cast("string")), "countries")).alias("country"), found.alias("words"))
        .select("country", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
        .groupBy("country", "word").agg(F.count(F.lit(1)).alias("posts"))
        .checkpoint()
    )
    of_names = lexicon_names(lexicon).select(F.explode(words(F.col("name"))).alias("word")).distinct()
    everywhere = counts.where("country IS NULL").select("word", F.col("posts").alias("in_all"))
    naming = counts.where("country IS NOT NULL AND word = ''").select("country", F.col("posts").alias("naming"))
    all_posts = everywhere.where("word = ''").agg(F.coalesce(F.max("in_all"), F.lit(0))).first()[0]

    rows = (
        counts.where("country IS NOT NULL AND word <> ''").join(of_names, "word", "left_anti")
        .join(everywhere, "word").join(naming, "country")
        .withColumn("others", F.lit(all_posts) - F.col("naming"))
    )
    # Within a country, posts / naming - (in_all - posts) / others has the order of this whole number.
    def whole(c: F.Column) -> F.Column:
        return c.cast("decimal(18,0)")

    lead = F.when(F.col("others") == 0, whole(F.col("posts"))).otherwise(
        whole(F.col("posts")) * whole(F.lit(all_posts)) - whole(F.col("in_all")) * whole(F.col("naming")))
    elsewhere = F.when(F.col("others") == 0, 0.0).otherwise((F.col("in_all") - F.col("posts")) / F.col("others"))
    best_first = Window.partitionBy("country").orderBy(F.desc("lead"), F.desc("posts"), "word")
    return (
        rows.withColumn("lead", lead).where("lead > 0")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
        .select("country", "rank", "word", "posts", (F.col("posts") / F.col("naming") - elsewhere).alias("score"))
    )
