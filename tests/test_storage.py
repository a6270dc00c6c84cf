"""Stored tables: exact loads, change feeds, merged landing files and reuse inside a job."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from postflow.plans.common import reused, stored
from postflow.plans.dimensions import load_authors_exact, load_posts_exact
from postflow.plans.facts import write_literal_fact
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, LANDING, POST_DIM
from postflow.sources import compaction
from postflow.sources.compaction import compact_landing, read_compacted, replaced_files
from postflow.sources.sinks import size_output
from postflow.streaming.landing import land_rows, run_to_end
from tests.compare import spark_rows
from tests.conftest import DATA_DIR
from tests.helpers import LOAD_1, landing, lexicon


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True)}


def _catalog(wh, name):
    return f"{wh.root}/catalog/{name}"


def test_exact_loads_store_what_they_return(spark):
    odd = os.path.join(DATA_DIR, "odd")
    wh = Warehouse.create(spark, "exact-odd")
    land = spark.read.parquet(f"{odd}/landing_posts.parquet")
    for name, schema, load in (("author_dimension", AUTHOR_DIM, load_authors_exact), ("post_dimension", POST_DIM, load_posts_exact)):
        stored = spark.read.parquet(f"{odd}/{name}.parquet")
        # A row twice in an hour without a full key, as an earlier load left it.
        odd_hour = stored.where("day = 3").limit(1).selectExpr(*[f"cast(null as int) {c}" if c == "hour" else c for c in stored.columns])
        wh.import_rows(stored.unionByName(odd_hour).unionByName(odd_hour), name, schema)
        returned = spark_rows(load(wh, land))
        assert spark_rows(wh.read(name).select(*load(wh, land).columns)) == returned
        before = _files(_catalog(wh, name))
        load(wh, land)
        assert _files(_catalog(wh, name)) == before


def test_a_null_that_changes_its_column_is_stored(spark):
    at = dt.datetime(2026, 3, 5, 10, tzinfo=dt.timezone.utc)
    wh = Warehouse.create(spark, "swapped")
    wh.import_rows(spark.createDataFrame([("a", "n", True, 5, None, 2026, 3, 5, 10)], AUTHOR_DIM), "author_dimension", AUTHOR_DIM)
    row = ("1", "x", at, 1, 1, 1, "a", "n", True, None, 5, 1, 2026, 3, 5, 10)
    load_authors_exact(wh, spark.createDataFrame([row], LANDING))
    assert [(r.author_followers_count, r.author_following_count) for r in wh.read("author_dimension").collect()] == [(None, 5)]


def test_mentions_are_found_once_and_released(spark):
    wh = Warehouse.create(spark, "reuse")
    rows = landing(spark, LOAD_1)
    posts, authors = rows.select(*POST_DIM.fieldNames()), rows.select(*AUTHOR_DIM.fieldNames())
    write_literal_fact(posts, authors, lexicon(spark), wh.path("fact"))
    with reused(posts.where("tweet_id > 1")) as kept:
        assert kept.storageLevel.useMemory and kept.storageLevel.useDisk
        both = kept.groupBy("hour").count().join(kept.select("hour", "text"), "hour")
        assert both._jdf.queryExecution().executedPlan().toString().count("InMemoryTableScan") == 2
    assert not kept.storageLevel.useMemory
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


@pytest.fixture
def small_files(spark, tmp_path):
    """A landing folder that a stream filled in several micro-batches."""
    rows = spark.read.parquet(os.path.join(DATA_DIR, "odd", "landing_posts.parquet")).where("day <= 3 OR day IS NULL")
    path = f"{tmp_path}/landing"
    for i, part in enumerate(rows.randomSplit([1.0] * 3, 7)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        stream = spark.readStream.schema(LANDING).parquet(f"{tmp_path}/source")
        run_to_end(land_rows(stream, path, f"{tmp_path}/checkpoint"))
    return path, f"{tmp_path}/compacted", spark_rows(spark.read.schema(LANDING).parquet(path))


def test_compaction_changes_files_but_no_row(spark, small_files):
    path, store, rows = small_files
    assert spark_rows(read_compacted(spark, path, store)) == rows
    replaced = compact_landing(spark, path, store)
    live = read_compacted(spark, path, store)
    assert spark_rows(live) == rows
    hours = {os.path.dirname(f).split("year=")[1] for f in live.inputFiles()}
    assert len(live.inputFiles()) == len(hours) and replaced == replaced_files(spark, store).count() > len(hours)
    assert compact_landing(spark, path, store) == 0  # all hours are compact


def test_late_rows_count_after_a_compaction(spark, small_files, tmp_path):
    path, store, rows = small_files
    compact_landing(spark, path, store)
    late = spark.read.schema(LANDING).parquet(path).where("tweet_id IS NOT NULL").limit(3).collect()
    spark.createDataFrame(late, LANDING).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
    stream = spark.readStream.schema(LANDING).parquet(f"{tmp_path}/source")
    run_to_end(land_rows(stream, path, f"{tmp_path}/checkpoint"))
    want = spark_rows(spark.read.schema(LANDING).parquet(path))
    assert sum(want.values()) == sum(rows.values()) + 3
    assert spark_rows(read_compacted(spark, path, store)) == want
    assert compact_landing(spark, path, store) > 0  # merges a merged file again
    assert spark_rows(read_compacted(spark, path, store)) == want


def test_a_compaction_that_dies_midway_loses_and_repeats_nothing(spark, small_files, monkeypatch):
    path, store, rows = small_files

    def die(*_):
        raise RuntimeError("made to fail before the log is written")

    with monkeypatch.context() as m:
        m.setattr(compaction, "_log_run", die)
        with pytest.raises(RuntimeError):
            compact_landing(spark, path, store)
    assert glob.glob(f"{store}/rows/run=*") and spark_rows(read_compacted(spark, path, store)) == rows
    compact_landing(spark, path, store)
    assert spark_rows(read_compacted(spark, path, store)) == rows


def test_a_stored_step_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert stored(spark.range(100).mapInArrow(note, "id long")).count() == 100
    assert seen.value == 100


def test_few_rows_for_many_folders_are_written_by_several_tasks(spark):
    hours = spark.range(48).selectExpr("2023 year", "5 month", "int(1 + id / 24) day", "int(id % 24) hour", "id")
    per_hour = hours.groupBy("year", "month", "day", "hour").count()
    assert size_output(per_hour, files_per_partition=1).groupBy(F.spark_partition_id()).count().count() > 1
