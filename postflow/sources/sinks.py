"""Writing partitioned Parquet and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.schemas import HOUR_KEY


def size_output(df: DataFrame, partition_by: list[str] = HOUR_KEY, files_per_partition: int | None = None) -> DataFrame:
    """Spread rows over writer tasks by the output partition columns.

    With ``files_per_partition`` each output partition gets at most that
    many files: rows go by the partition columns plus a salt of that many
    values (use it for small aggregates such as facts).  Without it, the
    ``rebalance`` hint lets adaptive execution size the writer tasks from
    the data: small hours share a task and a busy hour is split over
    several, so no task writes a third of the data.
    """
    if files_per_partition is None:
        return df.hint("rebalance", *partition_by)
    if files_per_partition == 1:
        # Dealt anew over a fixed number of tasks: adaptive execution would give a few rows
        # for each of many folders to one task, which then creates every file.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(tasks, F.xxhash64(*partition_by))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
    return df.repartition(*[F.col(c) for c in partition_by], salt)


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] = HOUR_KEY,
    files_per_partition: int | None = None,
) -> None:
    """Write Parquet partitioned by the hour key (one copy of the key per row)."""
    (
        size_output(df, partition_by, files_per_partition)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row (UTF-8)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
