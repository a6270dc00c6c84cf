"""Streaming landing: wire lines to hour-partitioned Parquet.

The stream is stateless and has no watermark: every line lands, however
late, in the partition of its own event hour.  The file sink's commit log
and the checkpoint make a restart resume where the last committed batch
ended, so no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.lines import classify_lines, landing_rows, parse_lines
from postflow.operators.pages import FLAT_COLUMNS, flatten_pages, with_wire_line
from postflow.schemas import HOUR_KEY, LANDING, PAGE, POST_LINE
from postflow.sources.tables import stream_glob


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Unbounded source of wire lines.

    ``parquet`` reads (line_id, received_at, value) files, ``text`` reads
    raw lines into ``value``; ``socket`` and other formats are passed
    through.  A single file is read through a glob naming just that file.
    """
    reader = spark.readStream.options(**options)
    if fmt == "parquet":
        return reader.schema(POST_LINE).parquet(stream_glob(path))
    if fmt == "text":
        return reader.text(path)
    return reader.format(fmt).load(path) if path else reader.format(fmt).load()


def read_page_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Search-response pages as a stream, with the declared nested schema."""
    return spark.readStream.options(**options).schema(PAGE).parquet(stream_glob(path))


def _start(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=HOUR_KEY,
           available_now: bool = True, trigger_seconds: int | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger_seconds is not None:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


#: Parts of a micro-batch's input that share a writer task per hour.
PARTS_PER_WRITER = 8


def spread_by_hour(rows: DataFrame) -> DataFrame:
    """Spread a micro-batch over writer tasks by hour key and input.

    Nearly all of a live micro-batch belongs to the current hour, so an hour needs
    more writers the more there is to write.  One task writes what
    ``PARTS_PER_WRITER`` parts of the input have for an hour: a small batch leaves
    one file per hour, a large one as many as it takes.  Adaptive execution does
    not run inside streaming queries, so the spread is explicit.
    """
    writer = F.floor(F.spark_partition_id() / PARTS_PER_WRITER)
    return rows.withColumn("_writer", writer).repartition(*HOUR_KEY, "_writer").drop("_writer")


def land_lines(lines: DataFrame, landing_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Parse lines, add the hour key and append to ``landing_path``.

    Rows with a NULL hour key go to the default partition.
    """
    parsed = spread_by_hour(landing_rows(parse_lines(lines, keep=[])))
    return _start(parsed, landing_path, checkpoint, **trigger)


def land_rows(rows: DataFrame, landing_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append already-parsed landing rows (e.g. a historic import)."""
    return _start(rows.select(*LANDING.fieldNames()), landing_path, checkpoint, **trigger)


def split_lines(lines: DataFrame, landing_path: str, quarantine_path: str, checkpoint_dir: str,
                **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Route valid lines to landing and the others, with their status and raw
    value, to a quarantine folder.  Two sink queries share the source, each
    with its own checkpoint, so each sink is exactly-once on its own.
    """
    classified = classify_lines(lines)
    valid = landing_rows(classified.where(F.col("status") == "valid"))
    bad = classified.where(F.col("status") != "valid").select("line_id", "status", "value")
    q1 = _start(spread_by_hour(valid), landing_path, f"{checkpoint_dir}/landing", **trigger)
    q2 = _start(bad, quarantine_path, f"{checkpoint_dir}/quarantine", partition_by=None, **trigger)
    return q1, q2


def flatten_page_stream(pages: DataFrame, records_path: str, lines_path: str, checkpoint_dir: str,
                        **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Flatten pages as they are saved: records to Parquet, wire lines to text."""
    flat = flatten_pages(pages)
    q1 = _start(flat.select(*FLAT_COLUMNS), records_path, f"{checkpoint_dir}/records", partition_by=None, **trigger)
    q2 = _start(with_wire_line(flat).select("value"), lines_path, f"{checkpoint_dir}/lines", fmt="text",
                partition_by=None, **trigger)
    return q1, q2


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landing folder read back with the landing schema (committed files only)."""
    return spark.read.schema(LANDING).parquet(path).select(*LANDING.fieldNames())


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for bounded (available-now) queries and surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
