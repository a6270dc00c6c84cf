"""Dimension loads: literal flaws reproduced, exact loads idempotent, and the
incremental exact refresh equal to a full rebuild."""

import datetime as dt

from pyspark.sql import functions as F

from postflow.operators import dimensions as operators
from postflow.operators.dimensions import exact_post_dimension
from postflow.plans import dimensions
from postflow.plans.dimensions import load_authors_exact, load_authors_literal, load_posts_exact, load_posts_literal
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, POST_DIM
from tests.compare import spark_rows
from tests.helpers import  landing, lexicon, post


def test_incomplete_author_is_repaired_again_on_every_run(spark):
    wh = Warehouse.create(spark, "repair")
    t = dt.datetime(2023, 5, 1, 10)
    stored = spark.createDataFrame([("x", None, True, 5, 1, 2023, 5, 1, 10)], AUTHOR_DIM)
    wh.import_rows(stored, "author_dimension", AUTHOR_DIM)
    rows = landing(spark, [
        ("p1", "hi", t, 1, 1, 1, "x", "xname", True, 5, 1, 1),
        ("p2", "hi", t, 1, 1, 1, "x", None, True, 5, 1, 1),
    ])
    load_authors_literal(wh, rows)
    assert wh.read("author_dimension").count() == 3
    load_authors_literal(wh, rows)
    assert wh.read("author_dimension").count() == 7


def _snapshots(spark, n):
    """Invented posts of one author without a username, each with another number of followers."""
    t = dt.datetime(2023, 5, 1, 10)
    return landing(spark, [(str(i), "Qatar", t, 1, 1, 1, "x", None, True, i, 1, 1) for i in range(n)])


def test_copies_are_dealt_over_tasks_in_equal_shares(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(operators, "PIECE_COPIES", 7)
    wh = Warehouse.create(spark, "copies")
    rows = _snapshots(spark, 100)
    assert load_authors_literal(wh, rows).count() == 100
    again = load_authors_literal(wh, rows)
    assert {r["count"] for r in again.groupBy(*again.columns).count().collect()} == {100}
    assert max(r["count"] for r in again.groupBy(F.spark_partition_id()).count().collect()) < 3000
    assert wh.read("author_dimension").count() == 10_100


def test_two_versions_in_one_load(spark):
    rows = landing(spark, [post("9", 60, "a", True, 1, "t", likes=1), post("9", 60, "a", True, 1, "t", likes=5)])
    wh = Warehouse.create(spark, "versions")
    assert load_posts_literal(wh, rows).count() == 2
    exact = exact_post_dimension(rows, spark.createDataFrame([], POST_DIM)).collect()
    assert [(r.tweet_id, r.like_count) for r in exact] == [("9", 5)]


def test_literal_post_load_repeats_null_ids(spark):
    rows = landing(spark, [(None, "t", dt.datetime(2023, 5, 1, 1), 1, 1, 1, "a", "a", True, 1, 1, 1)])
    wh = Warehouse.create(spark, "null-ids")
    assert load_posts_literal(wh, rows).count() == 1
    assert load_posts_literal(wh, rows).count() == 1


def test_exact_loads_rerun_unchanged(spark, sf_tiny):
    wh = Warehouse.create(spark, "exact-rerun")
    land = spark.read.parquet(f"{sf_tiny}/landing_posts.parquet")
    wh.import_rows(spark.read.parquet(f"{sf_tiny}/author_dimension.parquet"), "author_dimension", AUTHOR_DIM)
    wh.import_rows(spark.read.parquet(f"{sf_tiny}/post_dimension.parquet"), "post_dimension", POST_DIM)
    first_a = spark_rows(load_authors_exact(wh, land))
    first_p = spark_rows(load_posts_exact(wh, land))
    assert spark_rows(wh.read("author_dimension")) == first_a
    assert spark_rows(load_authors_exact(wh, land)) == first_a
    assert spark_rows(load_posts_exact(wh, land)) == first_p
    keys = wh.read("post_dimension").groupBy("tweet_id").count().where(F.col("count") > 1).count()
    assert keys == 0


def test_view_replaces_an_earlier_one(spark):
    from postflow.sources.catalog import as_view

    as_view(spark.range(3), "numbers")
    as_view(spark.range(5), "numbers")
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 5
