"""Dimension jobs: candidates, literal and exact loads into a warehouse."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.dimensions import (
    author_candidates,
    each_copy,
    exact_author_dimension,
    exact_post_dimension,
    in_pieces,
    new_or_incomplete_authors,
    post_candidates,
    unseen_posts,
)
from postflow.plans.common import session, stored, table
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, HOUR_KEY, POST_DIM
from postflow.sources.catalog import append_into, drop_partitions, overwrite_touched_partitions

AUTHORS = "author_dimension"
POSTS = "post_dimension"


#: Rows that one task writes when a load repeats rows.
ROWS_PER_TASK = 2_000_000


def _spread_copies(rows: DataFrame) -> DataFrame:
    """Every copy of ``rows``, dealt over tasks by hour and in equal shares.

    Only the counts are shuffled and sorted: the tasks make the copies where they
    are needed, and write few hours each.
    """
    total = rows.agg(F.sum("copies")).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_TASK)
    within = F.xxhash64("author_id", "author_username", "author_followers_count", "_piece")
    return each_copy(in_pieces(rows).repartitionByRange(tasks, *HOUR_KEY, within).sortWithinPartitions(*HOUR_KEY))


def load_authors_literal(wh: Warehouse, landing: DataFrame, name: str = AUTHORS) -> DataFrame:
    """Append new or incomplete authors; returns the appended rows.

    The rows are stored before the append, so the returned frame is
    what was appended, not a re-evaluation against the grown table.  They are kept
    as counts of equal rows until they are written; a table with a column ``copies``
    stores the counts.
    """
    qualified = wh.ensure_table(name, AUTHOR_DIM)
    old = wh.read(name, counted=True)
    counts = stored(new_or_incomplete_authors(author_candidates(landing), old))
    if "copies" in old.columns:
        append_into(counts.repartitionByRange(wh.spark.sparkContext.defaultParallelism, *HOUR_KEY), qualified, placed=True)
        return each_copy(in_pieces(counts))
    rows = _spread_copies(counts)
    append_into(rows, qualified, placed=True)
    return rows


def load_posts_literal(wh: Warehouse, landing: DataFrame, name: str = POSTS) -> DataFrame:
    """Append unseen posts; returns the appended rows."""
    qualified = wh.ensure_table(name, POST_DIM)
    rows = stored(unseen_posts(post_candidates(landing), wh.read(name)))
    append_into(rows, qualified)
    return rows


def _digests(rows: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Number of rows and an order-free digest of them per partition, which tell NULLs and their places apart."""
    columns = [c for c in sorted(rows.columns) if c not in by]
    values = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy(*[F.col(c).alias(prefix + c) for c in by]).agg(
        F.struct(F.count(F.lit(1)), F.sum(values.cast("decimal(38,0)"))).alias(prefix + "digest"))


def replace_dimension(wh: Warehouse, rows: DataFrame, name: str, by: list[str] = HOUR_KEY) -> None:
    """Make table ``name``, partitioned by the columns ``by``, hold exactly ``rows``.

    Only partitions whose rows differ from the stored ones are written, and those
    that have no row left are dropped; the files of all others stay.  A NULL in a
    partition column counts as a value.  A run that fails midway leaves every
    partition either old or new, and the next run completes it.
    """
    qualified = wh.table(name)
    same = reduce(and_, [F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")) for c in by])
    both = _digests(rows, by, "new_").join(
        _digests(wh.read(name).select(*rows.columns), by, "old_"), same, "full_outer").where(
        ~F.col("new_digest").eqNullSafe(F.col("old_digest"))).checkpoint()
    changed = both.where(F.col("new_digest").isNotNull()).select(*[f"new_{c}" for c in by])
    if not changed.isEmpty():
        here = reduce(and_, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in by])
        overwrite_touched_partitions(rows.join(changed, here, "left_semi"), qualified)
    drop_partitions(both.where(F.col("new_digest").isNull()).select(*[F.col(f"old_{c}").alias(c) for c in by]), qualified)


def load_authors_exact(wh: Warehouse, landing: DataFrame, name: str = AUTHORS) -> DataFrame:
    """Rebuild the author dimension from landing; returns the new table.

    Hours with landing rows are rebuilt; stored hours without landing rows
    are kept, reduced to one row per (author, hour).
    """
    wh.ensure_table(name, AUTHOR_DIM)
    rows = exact_author_dimension(landing, wh.read(name)).checkpoint()
    replace_dimension(wh, rows, name)
    return rows


def load_posts_exact(wh: Warehouse, landing: DataFrame, name: str = POSTS) -> DataFrame:
    """Rebuild the post dimension from landing; returns the new table."""
    wh.ensure_table(name, POST_DIM)
    rows = exact_post_dimension(landing, wh.read(name)).checkpoint()
    replace_dimension(wh, rows, name)
    return rows


_SCHEMAS = {AUTHORS: AUTHOR_DIM, POSTS: POST_DIM}


def seeded_warehouse(spark: SparkSession, tables_dir: str, *names: str) -> Warehouse:
    """A new warehouse with copies of the stored dimensions, which exact loads can rewrite."""
    wh = Warehouse.create(spark)
    for name in names:
        wh.import_rows(table(spark, tables_dir, name), name, _SCHEMAS[name])
    return wh


def growing_warehouse(spark: SparkSession, tables_dir: str, *names: str) -> Warehouse:
    """A new warehouse that literal loads append to; the stored dimensions stay where they are."""
    wh = Warehouse.create(spark)
    for name in names:
        wh.adopt_rows(table(spark, tables_dir, name), name, _SCHEMAS[name])
    return wh


def distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return author_candidates(table(spark, tables_dir, "landing_posts"))


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return post_candidates(table(spark, tables_dir, "landing_posts"))


def load_author_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = growing_warehouse(spark, tables_dir, AUTHORS)
    return load_authors_literal(wh, table(spark, tables_dir, "landing_posts"))


def load_author_dim_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the second of two back-to-back literal author loads appends."""
    session(spark)
    wh = growing_warehouse(spark, tables_dir, AUTHORS)
    landing = table(spark, tables_dir, "landing_posts")
    load_authors_literal(wh, landing)
    return load_authors_literal(wh, landing)


def load_post_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = growing_warehouse(spark, tables_dir, POSTS)
    return load_posts_literal(wh, table(spark, tables_dir, "landing_posts"))


def load_author_dim_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = seeded_warehouse(spark, tables_dir, AUTHORS)
    return load_authors_exact(wh, table(spark, tables_dir, "landing_posts"))


def load_post_dim_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    wh = seeded_warehouse(spark, tables_dir, POSTS)
    return load_posts_exact(wh, table(spark, tables_dir, "landing_posts"))
