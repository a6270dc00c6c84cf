"""Bounded training samples and held-out folds, chosen by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``; NULL ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` ids for each value of ``by``, in the order of a hash of the id.

    ``rows`` has doc_id and ``by``.  Every task passes on ``most`` rows of a
    value at most, so a frequent value costs no more than a rare one.
    """
    ids = rows.select("doc_id", by).where(F.col("doc_id").isNotNull() & F.col(by).isNotNull()).distinct()
    order = Window.partitionBy(by).orderBy(F.xxhash64("doc_id"), "doc_id")
    return ids.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")
