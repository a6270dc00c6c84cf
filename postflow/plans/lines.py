"""Batch jobs over wire lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.config import new_run_dir
from postflow.functions.records import encode_record
from postflow.operators.lines import (
    classify_lines,
    duplicate_lines,
    landing_rows,
    late_arrivals,
    new_posts as new_posts_op,
    parse_lines,
)
from postflow.plans.common import session, table
from postflow.sources.sinks import write_lines, write_partitioned
from postflow.sources.tables import read_post_lines


def parse_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return parse_lines(read_post_lines(spark, tables_dir))


def split_invalid_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every line; valid records go to an hour-partitioned landing
    folder and the others, with their raw value, to a quarantine folder."""
    session(spark)
    out_dir = out_dir or new_run_dir(spark, "split-invalid")
    classified = classify_lines(read_post_lines(spark, tables_dir)).checkpoint()
    valid = classified.where(F.col("status") == "valid")
    write_partitioned(landing_rows(valid), f"{out_dir}/landing", "append")
    classified.where(F.col("status") != "valid").select("line_id", "status", "value").write.mode(
        "append"
    ).parquet(f"{out_dir}/quarantine")
    return classified.select("line_id", "status")


def new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return new_posts_op(parse_post_lines(spark, tables_dir), table(spark, tables_dir, "landing_posts"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    return duplicate_lines(read_post_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    session(spark)
    parsed = parse_lines(read_post_lines(spark, tables_dir), keep=["line_id", "received_at"])
    return late_arrivals(parsed)


def encode_post_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing rows back to wire lines, written as text and read back."""
    session(spark)
    out_dir = out_dir or new_run_dir(spark, "wire-lines")
    lines = table(spark, tables_dir, "landing_posts").select(encode_record().alias("value"))
    write_lines(lines, "value", out_dir)
    return spark.read.text(out_dir)

