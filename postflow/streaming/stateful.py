"""Streaming jobs that keep state across micro-batches.

All of them are exactly-once and independent of the order in which lines arrive
and of how they are split into micro-batches: replaying a batch after a failure
leaves the same rows.

Tables of best rows (one per key, greatest wins) are stored in levels.  A batch
writes a slot of the lowest level.  Once all slots of a level are full, they are
merged into a slot of the next one, and only then written over.  A table thus has
few folders however many batches it took, each row is rewritten once per level,
and since the best of repeated rows is the same row, no reader has to know which
slots have been merged already.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.lexicon import inline_names, whole_word_matches
from postflow.operators.lines import parse_lines
from postflow.operators.posts import AUTHOR_STATE_ORDER, POST_VERSION_ORDER, pick_greatest
from postflow.schemas import AUTHOR_DIM_COLUMNS, HOUR_KEY, POST_DIM_COLUMNS
from postflow.sources.tables import path_exists


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


#: Slots of a level.
SLOTS = 8


def store_best(rows: DataFrame, root: str, batch_id: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's best rows, and merge every level that is full now."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{root}/level=0/slot={batch_id % SLOTS}")
    level, turn = 0, batch_id
    while turn % SLOTS == SLOTS - 1:
        turn //= SLOTS
        full = spark.read.schema(rows.schema).parquet(f"{root}/level={level}")
        level += 1
        reduce(full).select(*rows.columns).write.mode("overwrite").parquet(f"{root}/level={level}/slot={turn % SLOTS}")


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedupe_lines(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery (smallest line_id) of every distinct value.

    A streaming aggregation keeps the smallest (line_id, received_at) per value
    in Spark's state store and hands each batch the values it touched.  Read
    the result with :func:`first_deliveries`.
    """
    def first_of(rows: DataFrame, first: F.Column) -> DataFrame:
        return rows.groupBy("value").agg(F.min(first).alias("first"))

    first = first_of(lines, F.struct("line_id", "received_at"))

    def emit(updated: DataFrame, batch_id: int) -> None:
        store_best(updated, out_root, batch_id, lambda rows: first_of(rows, F.col("first")))

    writer = first.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_deliveries(spark: SparkSession, out_root: str) -> DataFrame:
    """line_id, received_at and value of the first delivery of every value seen so far."""
    first = spark.read.parquet(out_root).groupBy("value").agg(F.min("first").alias("first"))
    return first.select("first.line_id", "first.received_at", "value")


ROWS_PER_FILE = 5_000_000
_LINE_COUNTS = "tweet_id string, batch long, before long, lines long, year int, month int, day int, hour int"


def hourly_line_counts(lines: DataFrame, counts_root: str, checkpoint: str, updates_root: str | None = None,
                       **kw) -> StreamingQuery:
    """Per event hour: lines (repeats included) and distinct post ids.

    The lines of every post id are stored per hour, partitioned by the hour key.  A
    batch reads and replaces the hours that it has lines of, so late lines update
    their old hour.  Each row keeps the number before its latest batch, from which
    a replayed batch counts again.  With ``updates_root``, a batch also writes the
    new totals of its hours.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = parse_lines(batch, keep=[]).dropna(subset=HOUR_KEY).groupBy(*HOUR_KEY, "tweet_id").agg(
            F.count(F.lit(1)).alias("new")).checkpoint()
        if new.isEmpty():
            return
        stored = spark.read.schema(_LINE_COUNTS).parquet(counts_root) if path_exists(spark, counts_root) else (
            spark.createDataFrame([], _LINE_COUNTS))
        earlier = stored.join(new.select(*HOUR_KEY).distinct(), HOUR_KEY, "left_semi").select(
            *HOUR_KEY, "tweet_id", "batch", "before", "lines")
        replayed = F.col("batch") == batch_id
        both = earlier.select(
            *HOUR_KEY, "tweet_id", F.when(replayed, F.col("before")).otherwise(F.col("lines")).alias("before"),
            F.lit(0).alias("new")).unionByName(new.withColumn("before", F.lit(0)))
        counts = both.groupBy(*HOUR_KEY, "tweet_id").agg(F.sum("before").alias("before"), F.sum("new").alias("new")).where(
            "before + new > 0").select("tweet_id", F.lit(batch_id).cast("long").alias("batch"), "before",
                                       (F.col("before") + F.col("new")).alias("lines"), *HOUR_KEY).checkpoint()
        # A live batch is nearly all of one hour, so its rows decide how many tasks share an hour.
        part = F.pmod(F.xxhash64("tweet_id"), F.lit(1 + counts.count() // ROWS_PER_FILE))
        counts.repartition(*HOUR_KEY, part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *HOUR_KEY).parquet(counts_root)
        if updates_root is not None:
            _totals(counts).write.mode("overwrite").parquet(batch_dir(updates_root, batch_id))

    return for_each_batch(lines, merge, checkpoint, **kw)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOUR_KEY).agg(F.sum("lines").cast("bigint").alias("lines"), F.count("tweet_id").alias("posts"))


def hourly_counts_table(spark: SparkSession, counts_root: str) -> DataFrame:
    """Current totals of every hour."""
    return _totals(spark.read.schema(_LINE_COUNTS).parquet(counts_root))


def country_mention_stream(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(line_id, tweet_id, hour key, country) per distinct country a line's
    text names as a whole word, as a stateless stream."""
    parsed = parse_lines(lines, keep=["line_id"])
    found = F.array_distinct(whole_word_matches(F.col("text"), inline_names(lexicon)))
    return parsed.select("line_id", "tweet_id", *HOUR_KEY, F.explode(found).alias("country"))


def _upsert(lines: DataFrame, table_root: str, checkpoint: str, valid: F.Column, keys: list[str],
            order: list[str], **kw) -> StreamingQuery:
    """Merge each batch's best record per key, with the columns that rank it."""
    def best(rows: DataFrame) -> DataFrame:
        return pick_greatest(rows, keys, order, HOUR_KEY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store_best(best(parse_lines(batch, keep=[]).where(valid)), table_root, batch_id, best)

    return for_each_batch(lines, merge, checkpoint, **kw)


_AUTHOR_KEYS = ["author_id", *HOUR_KEY]
_AUTHOR_ORDER = [*AUTHOR_STATE_ORDER, "author_following_count"]


def author_dim_upsert(lines: DataFrame, table_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Upsert author states per hour; read them with :func:`author_dim_table`."""
    valid = F.col("author_id").isNotNull()
    for c in HOUR_KEY:
        valid = valid & F.col(c).isNotNull()
    return _upsert(lines, table_root, checkpoint, valid, _AUTHOR_KEYS, _AUTHOR_ORDER, **kw)


def author_dim_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The best state of every author and hour over all batches."""
    stored = spark.read.parquet(table_root)
    return pick_greatest(stored, _AUTHOR_KEYS, _AUTHOR_ORDER).select(*AUTHOR_DIM_COLUMNS)


def post_dim_upsert(lines: DataFrame, table_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Upsert post versions; read them with :func:`post_dim_table`."""
    valid = F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull()
    return _upsert(lines, table_root, checkpoint, valid, ["tweet_id"], POST_VERSION_ORDER, **kw)


def post_dim_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The best version of every post over all batches, whatever hour it moved to."""
    stored = spark.read.parquet(table_root)
    return pick_greatest(stored, ["tweet_id"], POST_VERSION_ORDER, HOUR_KEY).select(*POST_DIM_COLUMNS)
