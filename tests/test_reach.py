"""Distinct posts and authors per period against exact counts."""

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest

from postflow.plans.reach import approx_reach_by_period
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, folder):
    path = os.path.join(DATA_DIR, folder)
    exact = defaultdict(lambda: (set(), set(), set()))
    for r in spark.read.parquet(f"{path}/landing_posts.parquet").select(
            "year", "month", "day", "hour", "tweet_id", "author_id").dropna(subset=["year", "month", "day", "hour"]).collect():
        day = date(r.year, r.month, r.day)
        for key in (("day", day), ("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
            for found, value in zip(exact[key], ((day, r.hour), r.tweet_id, r.author_id)):
                found |= {value} - {None}
    got = {(r.period, r.starts_on): r for r in approx_reach_by_period(spark, path).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for key, (hours, posts, authors) in exact.items():
        assert got[key].hours == len(hours)
        errors.append([abs(got[key].posts_estimate / len(posts) - 1), abs(got[key].authors_estimate / len(authors) - 1)])
    assert max(map(max, errors)) < 0.1
    assert all(sum(column) / len(errors) < 0.03 for column in zip(*errors))
