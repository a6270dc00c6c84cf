"""Erased authors leave no row behind, and nobody else loses one."""

import os
from collections import Counter

import pytest

from postflow.plans import erasure
from postflow.plans.common import table
from postflow.plans.dimensions import AUTHORS, POSTS
from postflow.plans.erasure import HOURLY, LANDED, erase, finish_erasures, stored_fact, stored_warehouse
from postflow.schemas import FACT_COLUMNS, HOUR_KEY
from tests.conftest import DATA_DIR

IDS = ["90000000", "3000000013"]


def _rows(df):
    return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


def _tables(wh):
    return {name: _rows(wh.read(name)) for name in (LANDED, AUTHORS, POSTS, HOURLY)}


def _reduced(spark, path, authors):
    tables = {name: [r.asDict() for r in table(spark, path, name).collect()] for name in (LANDED, AUTHORS, POSTS)}
    posts = {r["tweet_id"] for name in (LANDED, POSTS) for r in tables[name] if r["author_id"] in authors} - {None}
    return {name: Counter(tuple(r[c] for c in sorted(r)) for r in rows
                          if r["author_id"] not in authors and r.get("tweet_id") not in posts)
            for name, rows in tables.items()}


def test_only_erased_rows_go_even_if_a_run_dies(spark, monkeypatch, tmp_path):
    """On the rows of a few hours and those without an hour, from tables with NULLs and repeats."""
    source, path = os.path.join(DATA_DIR, "odd"), str(tmp_path)
    lexicon = table(spark, source, "country_lexicon")
    few = table(spark, source, LANDED).dropna(subset=HOUR_KEY).groupBy(*HOUR_KEY).count().orderBy(
        "count", *HOUR_KEY, ascending=False).limit(6).select(*HOUR_KEY).collect()
    some = " OR ".join(["year IS NULL", *(" AND ".join(f"{c} = {h[c]}" for c in HOUR_KEY) for h in few)])
    lexicon.write.parquet(f"{path}/country_lexicon.parquet")
    for name in (LANDED, AUTHORS, POSTS):
        table(spark, source, name).where(some).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    busiest = [r.author_id for r in table(spark, path, LANDED).where("author_id IS NOT NULL").groupBy("author_id").count().orderBy(
        "count", ascending=False).limit(2).collect()]
    authors = [*IDS, *busiest]
    want = _reduced(spark, path, authors)
    wh = stored_warehouse(spark, path)
    before = _tables(wh)

    erase(wh, ["no such author"], lexicon)
    assert _tables(wh) == before

    def dies(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(erasure, "drop_partitions", dies)
        with pytest.raises(RuntimeError):
            erase(wh, authors, lexicon)
    assert finish_erasures(wh, lexicon) == 1
    after = _tables(wh)
    assert {name: after[name] for name in want} == want != {name: before[name] for name in want}
    assert after[HOURLY] == _rows(stored_fact(wh, lexicon).select(*FACT_COLUMNS))
    assert finish_erasures(wh, lexicon) == 0
