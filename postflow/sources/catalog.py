"""Catalog tables over Parquet folders (no Hive support needed).

Tables are plain ``USING parquet`` data-source tables, partitioned by the
hour key, in a database whose folder the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.schemas import HOUR_KEY


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    partition_by: list[str] = HOUR_KEY,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table partitioned by the hour
    key.  With ``location`` the table is external over that folder.
    """
    where = f" LOCATION '{location}'" if location else ""
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) "
        f"USING parquet PARTITIONED BY ({parts}){where}"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make partition folders written outside the catalog visible."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL, replacing any earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Add the columns of ``schema`` that the table lacks; its rows have NULL there.  Returns whether any was missing."""
    known = set(spark.table(name).columns)
    missing = StructType([f for f in schema.fields if f.name not in known])
    if missing.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl_columns(missing)})")
    return bool(missing.fields)


def drop_partitions(partitions: DataFrame, name: str) -> None:
    """Remove single partitions, given as rows of partition values; the others stay as they are."""
    parts = [", ".join(f"`{c}`={'null' if v is None else repr(v)}" for c, v in row.asDict().items())
             for row in partitions.collect()]  # partitions are as few as the folders of the table
    for i in range(0, len(parts), 500):
        specs = ", ".join(f"PARTITION ({p})" for p in parts[i: i + 500])
        partitions.sparkSession.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def _for_table(df: DataFrame, name: str, rebalance: bool = True) -> DataFrame:
    """``df`` in the table's column order (``insertInto`` matches columns by
    position; those that ``df`` lacks are NULL), by default rebalanced by the partition
    columns so each writer task covers few partitions and files stay few and
    evenly sized."""
    spark = df.sparkSession
    fields = spark.table(name).schema.fields
    parts = partition_columns(spark, name)
    out = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    return out.hint("rebalance", *parts) if parts and rebalance else out


def append_into(df: DataFrame, name: str, placed: bool = False) -> None:
    """Append rows; partition values come from the data (dynamic partitions).

    Rows that the caller has ``placed`` are written by the tasks that hold them.
    """
    _for_table(df, name, not placed).write.insertInto(name)


def overwrite_touched_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _for_table(df, name).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
