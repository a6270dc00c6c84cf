"""Small hand-made tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.time import hour_key
from postflow.schemas import LANDING, RECORD_FIELDS

LEXICON = ["France", "Sudan", "Saudi Arabia", "Libya", "Qatar", "Oman", "Peru", "Japan", "Saudi Arabia", "India"]


def lexicon(spark: SparkSession, names=LEXICON) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string")


def post(tweet_id, minute_of_day, author, verified, followers, text, likes=1, day=1):
    """A landing record on 2023-05-<day>; username equals the author id."""
    created = dt.datetime(2023, 5, day) + dt.timedelta(minutes=minute_of_day)
    return (tweet_id, text, created, likes, 1, 1, author, author, verified, followers, 1, 1)


def landing(spark: SparkSession, records) -> DataFrame:
    record_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING.fields if f.name in RECORD_FIELDS)
    df = spark.createDataFrame(records, record_schema)
    return df.select(*RECORD_FIELDS, *hour_key(F.col("created_at")))


# Two loads of invented posts worked through by hand.
LOAD_1 = [
    post("1", 10 * 60 + 5, "a", True, 10, "France and Sudan #x #y"),
    post("1", 10 * 60 + 5, "a", True, 10, "France and Sudan #x #y"),
    post("2", 10 * 60 + 10, "b", False, 20, "#lead france FRANCE"),
    post("3", 10 * 60 + 20, "c", None, 30, "Saudi Arabia, Libya, news"),
    post("4", 11 * 60, "a", True, 10, "Qatar wins"),
    post("5", 11 * 60 + 30, "d", True, 40, "Oman wins #z"),
    post("6", 11 * 60 + 45, "d", True, 41, "no place"),
    post("7", 12 * 60, "b", False, 20, "quiet hour"),
]
LOAD_2 = [
    post("8", 13 * 60, "a", True, 10, "Peru again"),
    post("9", 13 * 60 + 10, "e", False, 50, "Japan trip"),
    post("2", 10 * 60 + 10, "b", False, 20, "#lead france FRANCE", likes=5),
]
