"""Merges the small files that a stream leaves in each hour of the landing folder.

Merged files are written beside the landing folder, and a log tells which files
they replace.  A log entry is one file, so it appears in a single step: before it
does, readers see the small files, afterwards the merged ones, and a run that dies
in between has changed nothing.  The landing folder itself stays as it is.  Streams
can go on writing to it and reading from it, and late rows count as soon as they
land, also in hours that have been merged.

Only one compaction may run at a time.  Replaced files can be deleted once no
reader uses them any more; :func:`replaced_files` lists them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import HOUR_KEY, LANDING
from postflow.sources.tables import path_exists, read_files

FILE_BYTES = 256 << 20


def replaced_files(spark: SparkSession, store: str) -> DataFrame:
    """file and run of everything that compactions have replaced."""
    if not path_exists(spark, f"{store}/log"):
        return spark.createDataFrame([], "file string, run string")
    return spark.read.schema("file string, run string").parquet(f"{store}/log")


def _live_files(spark: SparkSession, landing_path: str, store: str) -> tuple[list[str], list[str]]:
    """The landing files and the merged files that hold the current rows.

    Spark lists the same files wherever the folder is read.
    """
    log = replaced_files(spark, store).collect()
    gone, runs = {r["file"] for r in log}, {r["run"] for r in log}
    landed = spark.read.schema(LANDING).parquet(landing_path).inputFiles()
    merged = [f for run in sorted(runs) for f in spark.read.schema(LANDING).parquet(f"{store}/rows/run={run}").inputFiles()]
    return [f for f in landed if f not in gone], [f for f in merged if f not in gone]


def read_compacted(spark: SparkSession, landing_path: str, store: str) -> DataFrame:
    """Every landed row once, from merged files where there are any."""
    landed, merged = _live_files(spark, landing_path, store)
    return read_files(spark, landing_path, landed, LANDING).unionByName(
        read_files(spark, f"{store}/rows", merged, LANDING) if merged else spark.createDataFrame([], LANDING))


def _same(path: str) -> str:
    """A path without its scheme and its escapes, in which listings differ."""
    return unquote(path).split(":", 1)[-1].lstrip("/")


def _plan(spark: SparkSession, files: list[str], file_bytes: int) -> DataFrame:
    """file, hour folder and future number of files, for all files of hours that would have fewer."""
    listed = spark.read.format("binaryFile").load([unquote(f) for f in files]).select("path", "length")
    hours = listed.withColumn("folder", F.regexp_extract("path", r"(year=[^/]+/month=[^/]+/day=[^/]+/hour=[^/]+)/[^/]+$", 1))
    sizes = hours.groupBy("folder").agg(
        F.count(F.lit(1)).alias("now"), F.ceil(F.sum("length") / file_bytes).cast("int").alias("files"))
    return hours.join(sizes.where("files < now"), "folder").select("path", "folder", "files")


def _log_run(spark: SparkSession, store: str, run: str, files: list[str]) -> None:
    """Make the merged rows of ``run`` take the place of ``files``, in one step."""
    rows = spark.createDataFrame([(f, run) for f in files], "file string, run string")
    rows.coalesce(1).write.mode("append").parquet(f"{store}/log")


def compact_landing(spark: SparkSession, landing_path: str, store: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of every hour that could do with fewer; returns how many files were replaced.

    Files of about ``file_bytes`` are left.  Hours that are compact already are
    not touched.  Rows keep their hour partition, whatever their time says, and
    all repeats.
    """
    landed, merged = _live_files(spark, landing_path, store)
    if not landed and not merged:
        return 0
    plan = _plan(spark, landed + merged, file_bytes).checkpoint()
    chosen = {_same(r["path"]) for r in plan.select("path").collect()}
    if not chosen:
        return 0
    landed, merged = ([f for f in files if _same(f) in chosen] for files in (landed, merged))
    rows = read_files(spark, landing_path, landed, LANDING)
    if merged:
        rows = rows.unionByName(read_files(spark, f"{store}/rows", merged, LANDING))
    names = [F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) for c in HOUR_KEY]
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), n) for c, n in zip(HOUR_KEY, names)])
    sized = rows.withColumn("_folder", folder).join(
        plan.select(F.col("folder").alias("_folder"), "files").distinct(), "_folder")
    part = F.pmod(F.xxhash64("tweet_id", "created_at", "author_id", "like_count"), F.col("files"))
    run = uuid.uuid4().hex
    sized.withColumn("_part", part).repartition("_folder", "_part").select(*LANDING.fieldNames()).write.partitionBy(
        *HOUR_KEY).parquet(f"{store}/rows/run={run}")
    _log_run(spark, store, run, landed + merged)
    return len(landed) + len(merged)
