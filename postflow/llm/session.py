"""Session settings and table access shared by the text operators."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from postflow.config import prepare_session, shared_root


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone, the checkpoint folder and the size of Arrow batches.

    Texts differ in length by orders of magnitude, so batches are bounded by
    bytes: a Python worker then holds a few megabytes of text at a time,
    whatever the number of rows.  The functions that tasks run travel with the
    job, so executors need numpy and pyarrow but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    prepare_session(spark)
    shared_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
