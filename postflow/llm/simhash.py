"""Near-duplicate groups by SimHash fingerprints, compared through pivot distances.

A document's fingerprint has bit b set if more than half of its shingle
hashes have it set.  Documents are linked if their fingerprints differ in at
most ``max_bits`` bits, and linked documents form groups.

Search for links, without comparing all pairs:

1. Equal fingerprints collapse to one row, however many documents share them.
2. Cut the 64 bits into ``max_bits + 2`` bands.  Two fingerprints within
   ``max_bits`` bits agree on at least two bands, so every link is found among
   fingerprints that share some pair of bands.
3. There, each fingerprint is compared by its table of Hamming distances to
   fixed reference fingerprints (pivots).  By the triangle inequality, a pair
   whose distances to any pivot differ by more than ``max_bits`` can't be
   linked.  Survivors are verified bit by bit.
4. Each bucket passes on a spanning set of its links, never all pairs, and
   connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.session import prepare, table
from postflow.operators.graph import component_labels

SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
#: A bucket with more fingerprints is searched outwards from one member at a time.
PAIRWISE_BUCKET = 48


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), last.tolist())])
    counts = np.zeros(64, np.int64)
    for part in range(0, 8 * n, 8 << 14):  # bits of 16,384 hashes at a time
        rows = np.frombuffer(hashes[part: part + (8 << 14)], np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def _near(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits; ``of_a`` and ``of_b`` are their rows of pivot distances."""
    close = np.flatnonzero((np.abs(of_a - of_b) <= max_bits).all(axis=-1))
    a = np.broadcast_to(a, b.shape)
    verified = np.zeros(len(b), bool)
    verified[close] = np.bitwise_count(a[close] ^ b[close]) <= max_bits
    return verified


def spanning_links(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all fingerprints linked within equal ``bucket`` numbers (sorted).

    Small buckets compare all members in a few array steps.  In large ones,
    each member in turn claims all unclaimed neighbours, so a dense group of
    n costs about n comparisons instead of n squared.
    """
    pivots = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(bucket)]]))
    left, right = [], []
    small = np.repeat(sizes <= PAIRWISE_BUCKET, sizes)
    for gap in range(1, min(PAIRWISE_BUCKET, int(sizes.max(initial=0)))):
        i = np.flatnonzero((bucket[gap:] == bucket[:-gap]) & small[gap:])
        if len(i) == 0:
            break
        i = i[_near(values[i], values[i + gap], pivots[i], pivots[i + gap], max_bits)]
        left.append(i)
        right.append(i + gap)
    for start, size in zip(first[sizes > PAIRWISE_BUCKET], sizes[sizes > PAIRWISE_BUCKET]):
        waiting = np.arange(start, start + size)
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                x = reached.pop()
                hit = _near(values[x], values[waiting], pivots[x], pivots[waiting], max_bits)
                found, waiting = waiting[hit], waiting[~hit]
                reached.extend(found.tolist())
                left.append(np.full(len(found), x))
                right.append(found)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value it can reach through the links; at most one row a value."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[: len(left)], index[len(left):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """a, b: links between different fingerprints, enough to connect every group of linked ones."""
    bands = max_bits + 2
    cuts = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    keys = []
    for n, (i, j) in enumerate(combinations(range(bands), 2)):
        mask = masks[i] | masks[j]
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    spread = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The rows come sorted by bucket; the last bucket of a batch may go on in the next one.
        rest = pd.DataFrame({"fingerprint": np.zeros(0, np.int64), "bucket": np.zeros(0, np.int64)})

        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            value = rows["fingerprint"].to_numpy()
            a, b = spanning_links(rows["bucket"].to_numpy(), value.view(np.uint64), max_bits)
            a, b = _forest(value[a], value[b])
            return pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            if len(rows):
                whole = rows["bucket"] != rows["bucket"].iloc[-1]
                rest = rows[~whole]
                yield linked(rows[whole])
        yield linked(rest)

    sorted_rows = spread.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_rows.mapInPandas(search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id of the document's group, for every row.

    A NULL or empty text has fingerprint 0 and is linked like any other.
    Repeated rows give repeated rows.  Rows without a doc_id keep their group;
    its component_id is NULL only if no member has an id.  Other columns of
    ``docs`` are ignored.
    """
    prepare(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(links(distinct.select("fingerprint"), max_bits), "a", "b")
    member = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
