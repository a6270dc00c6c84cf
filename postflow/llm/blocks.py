"""Questions that blocks of documents put to corpus-wide tables, answered by shuffles.

Documents are cut into blocks of a few megabytes, in order of doc_id.  Each
block sends its distinct keys to buckets by key; a bucket sees what all blocks
know about its keys and sends an answer back.  A key that is frequent in the
corpus costs one entry per block, however often it occurs, and no table is
collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20


def in_blocks(docs: DataFrame, carry: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text, the columns in ``carry`` and block of every row, and the number of blocks.

    Blocks follow the order of doc_id, rows with equal ids share one, and rows
    without an id are in the last.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *carry)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    cuts = np.zeros(0, np.int64)
    if n > 1:
        shares = [i / n for i in range(1, n)]
        found = rows.agg(F.percentile_approx("doc_id", shares, 20 * n)).first()[0]
        cuts = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block_of(doc_id: pd.Series) -> pd.Series:
        known = doc_id.notna().to_numpy()
        out = np.full(len(doc_id), len(cuts), np.int32)
        out[known] = np.searchsorted(cuts, doc_id[known].to_numpy(np.int64))
        return pd.Series(out)

    return rows.withColumn("block", block_of("doc_id")), len(cuts) + 1


def split(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each well-mixed 64-bit key."""
    return ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays in a column of packed arrays."""
    return [np.frombuffer(x.as_buffer() or b"", kind) for chunk in column.chunks for x in chunk]
