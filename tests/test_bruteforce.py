"""Spark jobs against plain-Python versions on small tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.plans import facts, landing
from tests import bruteforce as bf
from tests.compare import diff, spark_rows
from tests.conftest import DATA_DIR

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables_dir(request):
    return os.path.join(DATA_DIR, request.param)


def test_hourly_fact_exact(spark, tables_dir):
    got = {(r.year, r.month, r.day, r.hour): tuple(r)[4:] for r in facts.exact_fact_rows(spark, tables_dir).collect()}
    assert got == bf.exact_fact(tables_dir)


def test_daily_fact(spark, tables_dir):
    got = {r.date: tuple(r)[1:] for r in facts.daily_fact(spark, tables_dir).collect()}
    want = {d: (v[0], v[1], v[2], v[4], v[5], v[6], v[7]) for d, v in
            bf.exact_fact(tables_dir, grain=lambda p: p["created_at"].date()).items()}
    assert got == want


def test_country_mentions_exact(spark, tables_dir):
    posts, _ = bf.exact_dims(tables_dir)
    names = bf.lexicon(tables_dir)
    want = Counter()
    for p in posts.values():
        found = bf.whole_word(p["text"], names)
        if found:
            want[(*p["H"], p["tweet_id"], tuple(found), len(found))] += 1
    got = spark_rows(facts.country_mentions_exact(spark, tables_dir))
    assert got == want, diff(got, want)


def test_author_history(spark, tables_dir):
    got = spark_rows(landing.author_history(spark, tables_dir))
    want = bf.author_history(tables_dir)
    assert got == want, diff(got, want)


def test_follower_growth(spark, tables_dir):
    got = spark_rows(landing.follower_growth(spark, tables_dir))
    want = bf.follower_growth(tables_dir)
    assert got == want, diff(got, want)


def test_hashtag_trend(spark, tables_dir):
    got = spark_rows(landing.hashtag_trend_24h(spark, tables_dir))
    want = bf.hashtag_trend(tables_dir)
    assert got == want, diff(got, want)


def test_extract_hashtags(spark, tables_dir):
    posts = bf.best_posts(bf.load(tables_dir, "landing_posts"))
    want = Counter((i, tuple(bf.tags(p["text"])), len(bf.tags(p["text"]))) for i, p in posts.items())
    got = spark_rows(landing.extract_hashtags(spark, tables_dir))
    assert got == want, diff(got, want)


def test_approximate_queries_within_bounds(spark, tables_dir):
    exact = {tuple(r)[:4]: r.authors for r in spark.read.parquet(f"{tables_dir}/landing_posts.parquet")
             .where("author_id is not null and year is not null and month is not null and day is not null and hour is not null")
             .groupBy("year", "month", "day", "hour").agg(F.count_distinct("author_id").alias("authors")).collect()}
    est = {tuple(r)[:4]: r.authors_estimate for r in landing.approx_distinct_authors_per_hour(spark, tables_dir).collect()}
    errs = [abs(est[k] - v) / v for k, v in exact.items()]
    assert set(est) == set(exact) and max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.03
    q = {tuple(r)[:4]: r for r in landing.approx_text_length_quantiles(spark, tables_dir).collect()}
    posts = bf.best_posts(bf.load(tables_dir, "landing_posts"))
    lengths = {}
    for p in posts.values():
        if p["text"] is not None:
            lengths.setdefault(p["H"], []).append(len(p["text"]))
    import math
    for H, ls in lengths.items():
        row = q[H]
        assert row.n == len(ls)
        for qq, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in ls if x < v)
            at_most = sum(1 for x in ls if x <= v)
            assert below <= math.ceil((qq + 0.01) * len(ls)) and at_most >= math.floor((qq - 0.01) * len(ls))


def test_history_merge_of_two_halves_equals_full_history(spark, tables_dir):
    from postflow.operators.authors import author_versions, merge_history

    rows = spark.read.parquet(f"{tables_dir}/landing_posts.parquet")
    cut = F.lit("2026-03-16 00:00:00").cast("timestamp")
    older = author_versions(rows.where(F.col("created_at") < cut))
    newer = author_versions(rows.where(F.col("created_at") >= cut))
    merged = merge_history(older, newer)
    assert spark_rows(merged) == bf.author_history(tables_dir)


def test_approximate_top_hashtags_within_bounds(spark, tables_dir):
    posts = bf.best_posts(bf.load(tables_dir, "landing_posts"))
    exact = {}
    for p in posts.values():
        for t in set(bf.tags(p["text"])):
            exact.setdefault(p["created_at"].date(), Counter())[t] += 1
    got = {}
    for r in landing.approx_top_hashtags_per_day(spark, tables_dir).collect():
        got.setdefault(r.date, []).append(r)
    assert set(got) <= set(exact)
    for day, counts in exact.items():
        rows = got.get(day, [])
        assert len(rows) <= 10 and sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        returned = {r.hashtag for r in rows}
        for r in rows:
            assert counts[r.hashtag] >= 0.9 * tenth
            assert abs(r.posts_estimate - counts[r.hashtag]) <= 0.05 * counts[r.hashtag]
        assert {t for t, n in counts.items() if n > 1.1 * tenth} <= returned


def test_author_history_of_two_runs_equals_one(spark, tables_dir, tmp_path):
    rows = spark.read.parquet(f"{tables_dir}/landing_posts.parquet")
    cut = F.lit("2026-03-16 00:00:00").cast("timestamp")
    for name, part in (("old", rows.where(F.col("created_at") < cut)), ("new", rows.where(F.col("created_at") >= cut))):
        part.write.parquet(f"{tmp_path}/{name}/landing_posts.parquet")
        landing.author_history(spark, f"{tmp_path}/{name}", table_path=f"{tmp_path}/history")
    assert spark_rows(spark.read.parquet(f"{tmp_path}/history")) == bf.author_history(tables_dir)
