"""Streaming jobs over a staged file source: restarts, batch splits, merges."""

import glob
import json
import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from postflow.operators.lines import classify_lines, parse_lines
from postflow.operators.posts import pick_greatest, POST_VERSION_ORDER
from postflow.schemas import HOUR_KEY, POST_DIM_COLUMNS
from postflow.streaming import stateful
from postflow.streaming.landing import land_lines, read_landed, read_line_stream, run_to_end
from postflow.streaming.stateful import (
    author_dim_table,
    author_dim_upsert,
    dedupe_lines,
    first_deliveries,
    hourly_counts_table,
    hourly_line_counts,
    post_dim_table,
    post_dim_upsert,
)
from tests.compare import spark_rows


def _stage(spark, sf_tiny, parts):
    lines = spark.read.parquet(f"{sf_tiny}/post_lines.parquet")
    src = tempfile.mkdtemp(prefix="lines-src-")
    ids = sorted(r.line_id for r in lines.select("line_id").collect())
    cuts = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    return lines, src, [lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)) for lo, hi in zip(cuts, cuts[1:])]


def test_landing_restart_neither_loses_nor_repeats(spark, sf_tiny):
    lines, src, parts = _stage(spark, sf_tiny, 2)
    out = tempfile.mkdtemp(prefix="landing-")

    def run():
        run_to_end(land_lines(read_line_stream(spark, src), f"{out}/data", f"{out}/cp"))

    parts[0].coalesce(1).write.mode("append").parquet(src)
    run()
    parts[1].coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    expected = parse_lines(lines, keep=[]).drop("line_id")
    got = read_landed(spark, f"{out}/data")
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_dedupe_does_not_depend_on_batches(spark, sf_tiny):
    lines, src, parts = _stage(spark, sf_tiny, 5)
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="dedupe-")
    stream = read_line_stream(spark, src, maxFilesPerTrigger=1)
    run_to_end(dedupe_lines(stream, f"{out}/rows", f"{out}/cp"))
    got = first_deliveries(spark, f"{out}/rows")
    expected = lines.groupBy("value").agg(F.min(F.struct("line_id", "received_at")).alias("f")).select(
        "f.line_id", "f.received_at", "value"
    )
    assert spark_rows(got) == spark_rows(expected)


def test_post_upsert_equals_batch_reduction(spark, sf_tiny):
    lines, src, parts = _stage(spark, sf_tiny, 3)
    for p in reversed(parts):
        p.coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="upsert-")
    stream = read_line_stream(spark, src, maxFilesPerTrigger=1)
    run_to_end(post_dim_upsert(stream, f"{out}/table", f"{out}/cp"))
    got = post_dim_table(spark, f"{out}/table")
    parsed = parse_lines(lines, keep=[]).where(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())
    expected = pick_greatest(parsed, ["tweet_id"], POST_VERSION_ORDER, POST_DIM_COLUMNS).select(*POST_DIM_COLUMNS)
    assert spark_rows(got) == spark_rows(expected)
    assert HOUR_KEY[0] in got.columns


def _stream_of(spark, batches, schema):
    """A stream with one micro-batch per given list of rows."""
    src = tempfile.mkdtemp(prefix="batches-")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.02)  # files are read in the order of their times
    return read_line_stream(spark, src, maxFilesPerTrigger=1), tempfile.mkdtemp(prefix="out-")


def _line(n, tweet, author, time_, likes):
    """A made-up wire line."""
    value = json.dumps({"tweet_id": tweet, "text": "x", "created_at": f"2026-03-05 {time_}:00.000", "like_count": likes,
                        "reply_count": 0, "quote_count": 0, "author_id": author, "author_username": f"u{likes}",
                        "verified": True, "author_followers_count": likes, "author_following_count": 1,
                        "author_tweet_count": 1})
    return (n, None, value)


LINES = "line_id long, received_at timestamp, value string"


def test_lines_that_arrive_out_of_order_are_all_kept(spark):
    stream, out = _stream_of(spark, [[(5, None, "b")], [(2, None, "a")], [(1, None, "b")]], LINES)
    run_to_end(dedupe_lines(stream, f"{out}/rows", f"{out}/cp"))
    assert sorted((r.line_id, r.value) for r in first_deliveries(spark, f"{out}/rows").collect()) == [(1, "b"), (2, "a")]


def test_author_upsert_keeps_authors_of_other_batches(spark):
    batches = [[_line(1, "1", "a", "10:05", 1)], [_line(2, "2", "b", "10:10", 2)],
               [_line(3, "3", "a", "10:01", 9), _line(4, "4", "b", "10:20", 4)]]
    stream, out = _stream_of(spark, batches, LINES)
    run_to_end(author_dim_upsert(stream, f"{out}/t", f"{out}/cp"))
    got = sorted((r.author_id, r.author_username) for r in author_dim_table(spark, f"{out}/t").collect())
    assert got == [("a", "u1"), ("b", "u4")]


def test_many_batches_leave_few_folders(spark, monkeypatch):
    """With two slots a level, 13 batches merge three levels deep."""
    monkeypatch.setattr(stateful, "SLOTS", 2)
    rng = random.Random(4)
    batches = [[_line(10 * b + i, str(rng.randrange(9)), "a", f"1{rng.randrange(3)}:05", rng.randrange(50)) for i in range(4)]
               for b in range(13)]
    stream, out = _stream_of(spark, batches, LINES)
    run_to_end(post_dim_upsert(stream, f"{out}/t", f"{out}/cp"))
    best = {}
    for line in (json.loads(v) for batch in batches for _, _, v in batch):
        best[line["tweet_id"]] = max(best.get(line["tweet_id"], (-1, "")), (line["like_count"], line["created_at"][11:13]))
    got = {r.tweet_id: (r.like_count, str(r.hour)) for r in post_dim_table(spark, f"{out}/t").collect()}
    assert got == best
    assert len(glob.glob(f"{out}/t/level=*/slot=*")) <= 2 * 4


def test_hourly_counts_read_only_touched_hours_and_survive_a_replay(spark):
    batches = [[_line(1, "1", "a", "10:05", 1), _line(2, "1", "a", "10:05", 1)], [_line(3, "2", "a", "11:05", 7)],
               [_line(4, "1", "a", "10:59", 3), _line(5, "3", "a", "10:00", 3)]]
    stream, out = _stream_of(spark, batches, LINES)
    run_to_end(hourly_line_counts(stream, f"{out}/t", f"{out}/cp", f"{out}/updates"))
    want = [(10, 4, 2), (11, 1, 1)]

    def totals():
        return sorted((r.hour, r.lines, r.posts) for r in hourly_counts_table(spark, f"{out}/t").collect())

    assert totals() == want
    updates = spark.read.parquet(f"{out}/updates").select("batch", "hour", "lines").collect()
    assert sorted(map(tuple, updates)) == [(0, 10, 2), (1, 11, 1), (2, 10, 4)]
    # As after a failure between the write and the commit of the last batch.
    for name in ("commits/2", "commits/.2.crc"):
        os.rename(f"{out}/cp/{name}", f"{out}/{os.path.basename(name)}")
    run_to_end(hourly_line_counts(stream, f"{out}/t", f"{out}/cp", f"{out}/updates"))
    assert totals() == want


def test_post_that_changes_hour_has_one_row(spark):
    batches = [[_line(1, "1", "a", "10:05", 1)], [_line(2, "1", "a", "12:05", 7)], [_line(3, "1", "a", "11:05", 3)]]
    stream, out = _stream_of(spark, batches, LINES)
    run_to_end(post_dim_upsert(stream, f"{out}/t", f"{out}/cp"))
    assert [(r.tweet_id, r.hour, r.like_count) for r in post_dim_table(spark, f"{out}/t").collect()] == [("1", 12, 7)]


def test_text_after_the_object_makes_a_line_unparsable(spark):
    good = _line(1, "1", "a", "10:05", 1)[2]
    lines = [good, good + "  ", good + " x", good + good, good + "," + good, good + "]", good + ",0]x", "[1]", "oops", None]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], LINES)
    assert [r.tweet_id for r in parse_lines(df).orderBy("line_id").collect()] == ["1", "1"] + [None] * 8
    statuses = [r.status for r in classify_lines(df).orderBy("line_id").collect()]
    assert statuses == ["valid"] * 2 + ["unparsable"] * 8
