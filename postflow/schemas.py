"""Schemas of pages, wire records, the landing table, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import types as T

#: The hour key: calendar parts of a post's ``created_at`` in UTC.
HOUR_KEY = ["year", "month", "day", "hour"]

#: The 12 fields of a post record, in wire and landing order.
RECORD_FIELDS = [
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
]

#: Wire record as parsed from one JSON line.  ``created_at`` is read as text
#: and parsed by :func:`postflow.functions.time.parse_post_time`, which knows
#: the accepted forms; every other field must be readable as its type.
WIRE_RECORD = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("like_count", T.IntegerType()),
        T.StructField("reply_count", T.IntegerType()),
        T.StructField("quote_count", T.IntegerType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("author_username", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("author_followers_count", T.IntegerType()),
        T.StructField("author_following_count", T.IntegerType()),
        T.StructField("author_tweet_count", T.IntegerType()),
    ]
)

#: Landing rows: the record with a real timestamp, plus the hour key.
LANDING = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name == "created_at" else f.dataType)
        for f in WIRE_RECORD.fields
    ]
    + [T.StructField(c, T.IntegerType()) for c in HOUR_KEY]
)

#: Columns of the author dimension (partition columns last).
AUTHOR_DIM_COLUMNS = [
    "author_id",
    "author_username",
    "verified",
    "author_followers_count",
    "author_following_count",
    *HOUR_KEY,
]

#: Columns of the post dimension (partition columns last).
POST_DIM_COLUMNS = [
    "tweet_id",
    "author_id",
    "text",
    "created_at",
    "like_count",
    "reply_count",
    "quote_count",
    *HOUR_KEY,
]

AUTHOR_DIM = T.StructType([f for f in LANDING.fields if f.name in AUTHOR_DIM_COLUMNS])
#: The author dimension with equal rows stored once; ``copies`` says how many there are (NULL: one).
COUNTED_AUTHOR_DIM = T.StructType(
    [f for f in AUTHOR_DIM.fields if f.name not in HOUR_KEY]
    + [T.StructField("copies", T.LongType())]
    + [LANDING[c] for c in HOUR_KEY]
)
POST_DIM = T.StructType([LANDING[c] for c in POST_DIM_COLUMNS])

#: Hourly fact columns, in output order.
FACT_COLUMNS = [
    *HOUR_KEY,
    "num_tweets",
    "num_verified",
    "total_text_length",
    "most_recent_tweet_id",
    "num_authors",
    "num_hashtags",
    "num_mentioned_country",
    "most_mentioned_country",
]

_MEDIA = T.StructType([T.StructField("media_id", T.StringType()), T.StructField("kind", T.StringType())])

#: One saved page of the search service.  Declared, never inferred.
PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("text", T.StringType()),
                        T.StructField("created_at", T.StringType()),
                        T.StructField("author_id", T.StringType()),
                        T.StructField("lang", T.StringType()),
                        T.StructField("conversation_id", T.StringType()),
                        T.StructField("in_reply_to_user_id", T.StringType()),
                        T.StructField("geo", T.StructType([T.StructField("place_id", T.StringType())])),
                        T.StructField(
                            "public_metrics",
                            T.StructType(
                                [
                                    T.StructField("like_count", T.IntegerType()),
                                    T.StructField("reply_count", T.IntegerType()),
                                    T.StructField("quote_count", T.IntegerType()),
                                    T.StructField("retweet_count", T.IntegerType()),
                                ]
                            ),
                        ),
                        T.StructField("media", T.ArrayType(_MEDIA)),
                    ]
                )
            ),
        ),
        T.StructField(
            "includes",
            T.StructType(
                [
                    T.StructField(
                        "users",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("username", T.StringType()),
                                    T.StructField("verified", T.BooleanType()),
                                    T.StructField("created_at", T.StringType()),
                                    T.StructField(
                                        "public_metrics",
                                        T.StructType(
                                            [
                                                T.StructField("followers_count", T.IntegerType()),
                                                T.StructField("following_count", T.IntegerType()),
                                                T.StructField("tweet_count", T.IntegerType()),
                                            ]
                                        ),
                                    ),
                                ]
                            )
                        ),
                    ),
                    T.StructField(
                        "places",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(n, T.StringType())
                                    for n in ("id", "name", "full_name", "country", "country_code", "place_type")
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("result_count", T.IntegerType()),
                    T.StructField("newest_id", T.StringType()),
                    T.StructField("oldest_id", T.StringType()),
                    T.StructField("next_token", T.StringType()),
                ]
            ),
        ),
    ]
)

#: Wire lines as the stream receives them.
POST_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
