"""Erases authors from a warehouse: their landed posts, their dimension rows and their share of the fact.

All rewritten partitions are staged before any table changes, and a log tells that they are
complete.  From then on, a run that dies can be finished from the staged rows, which hold
nothing of the erased authors; before, it has changed nothing.  Only partitions with
erased rows are written.  No other job may write to the warehouse in the meantime.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.dimensions import exact_author_dimension, exact_post_dimension
from postflow.operators.facts import exact_hourly_fact
from postflow.plans.common import session, table
from postflow.plans.dimensions import AUTHORS, POSTS, replace_dimension
from postflow.plans.facts import FACT, exact_fact_rows
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, FACT_COLUMNS, HOUR_KEY, LANDING, POST_DIM
from postflow.sources.catalog import drop_partitions, overwrite_touched_partitions, partition_columns
from postflow.sources.tables import path_exists

LANDED = "landing_posts"
HOURLY = "hourly_fact"
_SCHEMAS = {LANDED: LANDING, AUTHORS: AUTHOR_DIM, POSTS: POST_DIM}
#: Tables copied for one erasure have a partition per day, which takes far fewer files than one per hour.
DAY = HOUR_KEY[:3]


def stored_fact(wh: Warehouse, lexicon: DataFrame) -> DataFrame:
    """The corrected hourly fact of the warehouse's tables."""
    landing = wh.read(LANDED)
    return exact_hourly_fact(exact_post_dimension(landing, wh.read(POSTS)), exact_author_dimension(landing, wh.read(AUTHORS)), lexicon)


def _same(left: str, right: str, columns: list[str]) -> F.Column:
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _touched(wh: Warehouse, name: str, folder: str) -> tuple[DataFrame, list[str]]:
    """The staged partitions of a table that have erased rows, and its partition columns."""
    by = partition_columns(wh.spark, wh.table(name))
    return wh.spark.read.schema(StructType([_SCHEMAS[name][c] for c in by])).parquet(f"{folder}/touched"), by


def _stage(wh: Warehouse, name: str, authors: list[str], posts: DataFrame, folder: str) -> None:
    """Write which partitions of a table have erased rows, and what stays of them."""
    rows = wh.read(name)
    gone = F.coalesce(F.col("author_id").isin(authors), F.lit(False))
    if "tweet_id" in rows.columns:
        rows = rows.join(posts.withColumn("_erased", F.lit(True)), "tweet_id", "left")
        gone = gone | F.col("_erased").isNotNull()
    marked = rows.withColumn("_gone", gone)
    marked.where("_gone").select(*partition_columns(wh.spark, wh.table(name))).distinct().write.parquet(f"{folder}/touched")
    touched, by = _touched(wh, name, folder)
    left = marked.where("NOT _gone").alias("r").join(touched.alias("t"), _same("r", "t", by), "left_semi")
    left.select(*_SCHEMAS[name].fieldNames()).write.parquet(f"{folder}/rows")


def _log(wh: Warehouse, run: str, state: str) -> None:
    wh.spark.createDataFrame([(run, state)], "run string, state string").coalesce(1).write.mode("append").parquet(
        wh.path("erasures/log"))


def _apply(wh: Warehouse, run: str, lexicon: DataFrame) -> None:
    """Put staged partitions in place and correct the fact; may be repeated."""
    for name, schema in _SCHEMAS.items():
        folder = wh.path(f"erasures/{run}/{name}")
        rows = wh.spark.read.schema(schema).parquet(f"{folder}/rows")
        touched, by = _touched(wh, name, folder)
        if not rows.isEmpty():
            overwrite_touched_partitions(rows, wh.table(name))
        empty = touched.alias("t").join(rows.select(*by).distinct().alias("r"), _same("t", "r", by), "left_anti")
        drop_partitions(empty, wh.table(name))
    replace_dimension(wh, stored_fact(wh, lexicon).checkpoint(), HOURLY, partition_columns(wh.spark, wh.table(HOURLY)))
    _log(wh, run, "done")


def finish_erasures(wh: Warehouse, lexicon: DataFrame) -> int:
    """Complete erasures that were interrupted once all was staged; returns how many there were."""
    if not path_exists(wh.spark, wh.path("erasures/log")):
        return 0
    log = wh.spark.read.schema("run string, state string").parquet(wh.path("erasures/log"))
    open_runs = [r["run"] for r in log.groupBy("run").agg(F.count_if(F.col("state") == "done").alias("done")).where("done = 0").collect()]
    for run in open_runs:
        _apply(wh, run, lexicon)
    return len(open_runs)


def erase(wh: Warehouse, author_ids: Iterable[str], lexicon: DataFrame) -> None:
    """Remove all rows of some authors, and all rows of their posts whatever author these name.

    A post is theirs if its id occurs with one of them in landing or in the post
    dimension.  Ids compare exactly; ids that occur nowhere change nothing.  The fact is
    computed from what is left, and only its changed partitions are written.
    """
    finish_erasures(wh, lexicon)
    authors = list(author_ids)
    theirs = [wh.read(name).where(F.col("author_id").isin(authors) & F.col("tweet_id").isNotNull()).select("tweet_id")
              for name in (LANDED, POSTS)]
    posts = theirs[0].union(theirs[1]).distinct().checkpoint()
    run = uuid.uuid4().hex
    for name in _SCHEMAS:
        _stage(wh, name, authors, posts, wh.path(f"erasures/{run}/{name}"))
    _log(wh, run, "ready")
    _apply(wh, run, lexicon)


def stored_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse with copies of landing and both dimensions, and the corrected fact of them."""
    wh = Warehouse.create(spark)
    for name, schema in {**_SCHEMAS, HOURLY: FACT}.items():
        wh.ensure_table(name, schema, DAY)
        wh.import_rows(exact_fact_rows(spark, tables_dir) if name == HOURLY else table(spark, tables_dir, name), name, schema)
    return wh


def erase_authors(spark: SparkSession, tables_dir: str, author_ids: Iterable[str] = ("90000000", "3000000013")) -> DataFrame:
    """The stored hourly fact after authors have been erased from all tables on request."""
    session(spark)
    wh = stored_warehouse(spark, tables_dir)
    erase(wh, author_ids, table(spark, tables_dir, "country_lexicon"))
    return wh.read(HOURLY).select(*FACT_COLUMNS)
