"""Mixes sources to target weights with weighted sampling (Efraimidis and Spirakis).

Every source has a target number of words.  As many complete epochs as fit come
first: each document is taken that often.  The rest of the target is filled with
whole documents in the order of random keys ``-ln(u) / weight``, least first, so
that documents of better quality come earlier but all have a chance.  The
random numbers are derived from the document, so a rerun gives the same mix.

A source may hold most of the corpus.  Its keys are therefore dealt out by range,
and each range adds what the ranges before it sum up to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.flat import chunks, join_texts, word_bounds
from postflow.llm.session import prepare, table

#: Shares of the sources in the order of their names, repeating.
SHARES = (5.0, 2.0, 1.0)
LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words) and quality of every row.

    ``quality`` is the share of letters among the characters of the words (in
    bytes), from 0.05 to 1: tables of numbers, markup and other symbols lower it.
    NULL and texts without words have size 0 and quality 0.05.
    """
    prepare(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = join_texts(batch.column("text"))
            starts, ends = word_bounds(data)
            first = np.searchsorted(starts, offsets)
            filled = np.concatenate([[0], np.cumsum(ends - starts)])[first]
            letters = np.concatenate([[0], np.cumsum(LETTER[data])])[offsets]
            share = np.diff(letters) / np.maximum(np.diff(filled), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(first)), pa.array(np.maximum(share, 0.05))],
                ["doc_id", "source", "size", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(
        measure, f"doc_id {kind}, source string, size long, quality double")


def source_targets(sizes: DataFrame, shares: tuple[float, ...] = SHARES, most_epochs: int = 3) -> DataFrame:
    """source, source_size and target of every source in ``sizes`` (source and size of documents).

    All targets together are as large as the corpus.  They are in proportion to
    ``shares``, dealt out to the sources in the order of their names (NULL last),
    but none is above ``most_epochs`` times its source; the others share what is
    over, again in proportion.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*map(F.lit, shares)), (place % len(shares) + 1).cast("int"))
    totals = totals.withColumn("share", share).withColumn("cap", F.col("source_size") * most_epochs)
    # Sources reach their cap in this order.  With those before a row capped, the others get ``level`` per share.
    order = Window.orderBy(F.col("cap") / F.col("share"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - capped) / left
    totals = totals.withColumn("level", level)
    level = F.min(F.when(F.col("level") * F.col("share") <= F.col("cap"), F.struct(F.col("cap") / F.col("share"), "level"))).over(every)
    return totals.withColumn("level", level["level"]).select(
        "source", "source_size", F.least(F.col("level") * F.col("share"), F.col("cap").cast("double")).alias("target"))


def mix_sources(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every row of ``sized``.

    ``sized`` has doc_id, source, size and quality (a weight above 0), ``targets``
    has source, source_size and target.  ``taken`` is the number of words that the
    mix takes from the document, repeats counted: a multiple of its size.  What a
    source gives differs from its target by half of one document at most.
    Repeated rows are documents of their own; which of them is taken makes no
    difference.  Rows without words give nothing.
    """
    prepare(sized.sparkSession)
    # A number in (0, 1) from the document's own hash; equal rows get equal keys and stay interchangeable.
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", "size", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = sized.withColumn("key", -F.log(u) / F.col("quality"))
    dealt = keyed.repartitionByRange("source", "key", "doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("before_part", F.coalesce(F.sum("part_size").over(order), F.lit(0)))
    start = parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), "before_part", "source_size", "target")
    within = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        start, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # Of the document that the budget ends in, the nearer end counts.
    again = (F.col("before_part") + F.col("before") + F.col("size") / 2 <= rest).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * (epochs + again)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sized = measure_texts(table(spark, tables_dir, "documents")).checkpoint()
    return mix_sources(sized, source_targets(sized)).select("doc_id", "size", "source_size", "target", "taken", "source")
