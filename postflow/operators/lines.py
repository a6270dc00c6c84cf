"""Wire lines: parsing, cleaning and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.records import parse_record
from postflow.schemas import HOUR_KEY, RECORD_FIELDS

#: Line statuses, in the order the rules are applied.
STATUSES = ["unparsable", "missing_id", "missing_author", "missing_time", "valid"]


def is_json_object(value: F.Column) -> F.Column:
    """True when the line is one complete JSON object and nothing else.

    JSON functions stop at the end of the first value.  As the head of an array
    with one and with two more elements, the line gives arrays of two and three
    elements only if the object takes up all of it.
    """
    def elements(rest: str) -> F.Column:
        return F.json_array_length(F.concat(F.lit("["), value, F.lit(rest)))

    whole = (elements(",0]") == 2) & (elements(",0,0]") == 3)
    return F.json_object_keys(value).isNotNull() & F.coalesce(whole, F.lit(False))


def parse_lines(lines: DataFrame, keep: list[str] = ("line_id",)) -> DataFrame:
    """Columns ``keep`` plus the 12 record fields and the hour key.

    A line that is not one complete JSON object gives NULL in every field
    (arrays and scalars included).
    """
    value = F.when(is_json_object(F.col("value")), F.col("value"))
    return lines.select(*keep, *parse_record(value))


def line_status(parsed: DataFrame, value_col: str = "value") -> F.Column:
    """The first defect of a parsed line, or 'valid'."""
    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return (
        F.when(~is_json_object(F.col(value_col)), F.lit("unparsable"))
        .when(blank("tweet_id"), F.lit("missing_id"))
        .when(blank("author_id"), F.lit("missing_author"))
        .when(F.col("created_at").isNull(), F.lit("missing_time"))
        .otherwise(F.lit("valid"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with their raw ``value`` and ``status``."""
    parsed = parse_lines(lines, keep=["line_id", "value"])
    return parsed.withColumn("status", line_status(parsed))


def landing_rows(parsed: DataFrame) -> DataFrame:
    """The landing columns of parsed lines."""
    return parsed.select(*RECORD_FIELDS, *HOUR_KEY)


def new_posts(parsed: DataFrame, landing: DataFrame) -> DataFrame:
    """Incoming post ids that never landed, with how they arrived.

    Lines are reduced to one row per id before the anti join, so the join
    compares one row per id on each side.
    """
    incoming = (
        parsed.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("num_lines"),
            F.max("like_count").alias("max_like_count"),
        )
    )
    landed = landing.select("tweet_id").where(F.col("tweet_id").isNotNull()).distinct()
    return incoming.join(landed, "tweet_id", "left_anti")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values delivered two or more times, byte for byte."""
    return (
        lines.groupBy("value")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .drop("value")
    )


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per UTC date of arrival: lines, lines over an hour late, the largest
    lag in whole seconds (rounded down) and the oldest post time."""
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000)).cast("bigint")
    rows = parsed.where(F.col("created_at").isNotNull()).select(
        F.to_date("received_at").alias("received_date"), lag.alias("_lag"), "created_at"
    )
    return rows.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_lag") > 3600).alias("late_lines"),
        F.max("_lag").alias("max_lag_seconds"),
        F.min("created_at").alias("oldest_created_at"),
    )
