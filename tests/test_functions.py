"""Column expressions on their edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.functions.lexicon import literal_matches, whole_word_matches
from postflow.functions.records import encode_record, parse_record
from postflow.functions.text import contains_word, hashtag_count, hashtag_count_literal, hashtags
from postflow.functions.time import lookback_window, parse_post_time
from postflow.operators.lines import classify_lines, parse_lines


@pytest.mark.parametrize(
    "text, literal, exact",
    [("#a b", 0, 1), ("a #b #c", 2, 2), ("a#b", 0, 0), ("a # b", 1, 0), ("a ##b", 1, 0), ("", 0, 0)],
)
def test_hashtag_counts(spark, text, literal, exact):
    row = spark.createDataFrame([(text,)], "t string").select(
        hashtag_count_literal(F.col("t")).alias("l"), hashtag_count(F.col("t")).alias("e")
    ).first()
    assert (row.l, row.e) == (literal, exact)


def test_hashtags_in_order_lower_cased(spark):
    df = spark.createDataFrame([("#Café! and #Nile #nile ##x a#b #",), (None,)], "t string")
    got = [r.h for r in df.select(hashtags(F.col("t")).alias("h")).collect()]
    assert got == [["café", "nile", "nile"], []]


def test_parse_post_time_forms(spark):
    df = spark.createDataFrame(
        [("2023-05-01T23:30:00.123999+02:00",), ("2026-03-05 10:05:00.123",), ("2026-03-05T10:05:00.1Z",),
         ("bad",), ("2026",), (None,)],
        "s string",
    )
    got = [r.t for r in df.select(parse_post_time(F.col("s")).alias("t")).collect()]
    assert got == [
        dt.datetime(2023, 5, 1, 21, 30, 0, 123000),
        dt.datetime(2026, 3, 5, 10, 5, 0, 123000),
        dt.datetime(2026, 3, 5, 10, 5, 0, 100000),
        None,
        None,
        None,
    ]


def test_parse_record_keeps_good_fields(spark):
    # Made-up wire lines with a count beyond INT, an unreadable time, and junk.
    lines = spark.createDataFrame(
        [
            (1, '{"tweet_id": "7", "like_count": 3000000000, "reply_count": 2, "created_at": "bad", "author_id": "u"}'),
            (2, "oops"),
            (3, '{"tweet_id": "8", "created_at": "2026-03-05 10:05:00.123", "author_id": " ", "lang": "en"}'),
            (4, "[1, 2]"),
        ],
        "line_id bigint, value string",
    )
    rows = {r.line_id: r for r in parse_lines(lines).collect()}
    assert rows[1].tweet_id == "7" and rows[1].like_count is None and rows[1].reply_count == 2
    assert rows[1].created_at is None and rows[1].year is None
    assert all(v is None for k, v in rows[2].asDict().items() if k != "line_id")
    assert rows[3].hour == 10
    assert all(v is None for k, v in rows[4].asDict().items() if k != "line_id")
    status = {r.line_id: r.status for r in classify_lines(lines.withColumn("received_at", F.current_timestamp())).collect()}
    assert status == {1: "missing_time", 2: "unparsable", 3: "missing_author", 4: "unparsable"}


def test_encode_then_parse_round_trip(spark, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/landing_posts.parquet")
    encoded = rows.select(encode_record().alias("value"), *rows.columns)
    back = encoded.select(*parse_record(F.col("value")), *[F.col(c).alias("_" + c) for c in rows.columns])
    mismatches = back.where(
        ~F.expr(" AND ".join(f"({c} <=> _{c})" for c in rows.columns))
    ).count()
    assert mismatches == 0


def test_whole_word_matching(spark):
    names = ["libya", "saudi arabia", "oman"]
    df = spark.createDataFrame(
        [("Libya, and #libya",), ("libyan",), ("SAUDI ARABIA!",), ("saudi  arabia",), ("romania oman_x",), (None,)],
        "t string",
    )
    got = [r.m for r in df.select(whole_word_matches(F.col("t"), names).alias("m")).collect()]
    assert got == [["libya"], [], ["saudi arabia"], [], [], None]
    lit = [r.m for r in df.select(literal_matches(F.col("t"), names).alias("m")).collect()]
    assert lit == [[], [], [], [], [], None]


def test_keyword_word_boundaries(spark):
    texts = ["Egypt", "EGYPT,", "#Egypt", "Egypt's", "Egyptian", "égypte", "ｅｇｙｐｔ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(contains_word(F.col("t"), "egypt").alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False, False]


def test_lookback_window_depends_on_date_only():
    start, end = lookback_window(dt.datetime(2026, 3, 20, 12, 0))
    assert start == dt.datetime(2026, 3, 14, 23) and end == dt.datetime(2026, 3, 19, 18)
    assert (end - start) == dt.timedelta(hours=115)
    assert lookback_window(dt.datetime(2026, 3, 20, 0, 1)) == (start, end)


def test_days_ago_at_matches_lookback_window(spark):
    from postflow.functions.time import days_ago_at

    now = dt.datetime(2026, 3, 20, 12, 0)
    row = spark.createDataFrame([(now,)], "now timestamp").select(
        days_ago_at(F.col("now"), 6, 23).alias("start"), days_ago_at(F.col("now"), 1, 18).alias("end")
    ).first()
    assert (row.start, row.end) == lookback_window(now)
