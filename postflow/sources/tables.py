"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.schemas import PAGE, POST_LINE


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search-response pages, read with the declared nested schema."""
    return spark.read.schema(PAGE).parquet(table_path(tables_dir, "search_responses"))


def read_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire lines (line_id, received_at, value) as a batch."""
    return spark.read.schema(POST_LINE).parquet(table_path(tables_dir, "post_lines"))


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    A file stream source needs a directory or a glob; a one-character class
    on the last character turns a single file into a glob without widening it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet folder or file at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.schema("_ int").parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder of files."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return [unquote(f).rsplit("/", 1)[-1] for f in spark.read.schema("_ int").parquet(path).inputFiles()] == [name]


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stream with a row per row of each new file below ``path``: the file it is in, as ``file``.

    No data column is read.  Of a folder that a stream writes, only committed
    files count.
    """
    source = stream_glob(path) if _is_file(spark, path) else path
    return spark.readStream.schema(schema).parquet(source).select(F.col("_metadata.file_path").alias("file"))


def read_files(spark: SparkSession, base: str, files: list[str], schema: StructType) -> DataFrame:
    """Some files of the table at ``base``, partition columns included."""
    if not files:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if not _is_file(spark, base):
        reader = reader.option("basePath", base)
    return reader.parquet(*map(unquote, files)).select(*schema.fieldNames())


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
