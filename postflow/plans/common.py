"""Helpers shared by jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postflow.config import new_run_dir, prepare_session
from postflow.schemas import HOUR_KEY
from postflow.sources.sinks import write_partitioned
from postflow.sources.tables import read_table


def session(spark: SparkSession) -> SparkSession:
    return prepare_session(spark)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, kept in memory and on disk for the jobs inside the block and released after them.

    Parts that are lost with an executor are computed again.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept as Parquet below the shared root.

    A checkpoint would compute the last stage twice and keep whole rows; of these
    files, readers take the columns that they need.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_and_read_back(df: DataFrame, path: str, schema: StructType, files_per_partition: int | None = 1) -> DataFrame:
    """Overwrite ``path`` with ``df`` partitioned by the hour key and return
    the folder read back with the declared schema, in ``schema``'s order.
    """
    write_partitioned(df, path, "overwrite", HOUR_KEY, files_per_partition)
    spark = df.sparkSession
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
