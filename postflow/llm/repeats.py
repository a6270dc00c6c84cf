"""Removes passages that an earlier document already has, found with merged suffix arrays.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller id.  The work is cut down in exact steps before suffixes are
sorted:

1. The *mark* of a 50-byte string is the least hash among its 24-byte parts.
   Equal strings have equal marks, so neighbouring strings with one mark form a
   *stretch*, and only stretches that share a mark can share a string.
2. Blocks of documents send the hashes of their distinct stretches to buckets.
   A stretch that an earlier block has in full is a repeat throughout.
3. Where one mark has different stretches, these partly overlap.  The texts of
   the earliest document with each go to the mark's bucket.  There, shards of texts are turned into
   Burrows-Wheeler transforms (BWT), which are merged by refining how their rows
   interleave, two characters deeper per round.  After 25 rounds, rows that are
   still together share 50 bytes, and the least document id among them tells
   for each which strings are repeats.

No suffix is sorted again when shards merge, and a passage that thousands of
documents share is one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postflow.llm.blocks import in_blocks, packed, split, unpack
from postflow.llm.flat import (
    chunks,
    gather_slices,
    join_texts,
    mix,
    per_group,
    per_pair,
    running_sums,
    slice_hashes,
    window_hashes,
)
from postflow.llm.session import prepare, table

PART = 24
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 1 << 19
PIECE_BYTES = 1 << 18  # arrays over a piece stay in a core's cache
NO_ID = np.iinfo(np.int64).max
COPIED, MIXED = 1, 2
FOUND = pa.schema([("block", pa.int32()), ("row", pa.binary()), ("place", pa.binary()), ("size", pa.binary())])
SHOWN = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), *list(FOUND)[1:],
                   ("owner", pa.binary()), ("texts", pa.binary()), ("number", pa.binary())])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one mark: their text, first string, number of strings, mark and hash of their bytes."""
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < length + 1:
        return {"text": none, "start": none, "size": none, "mark": none.view(np.uint64), "hash": none.view(np.uint64)}
    running = running_sums(data)
    least = window_hashes(running, PART)
    width, span = length - PART + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span:])
    # A string must end before the space that join_texts puts after its text.
    inside = np.zeros(len(least) + 1, np.int64)
    sizes = np.diff(offsets) - 1
    has = sizes >= length
    np.add.at(inside, offsets[:-1][has], 1)
    np.add.at(inside, offsets[:-1][has] + sizes[has] - length + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    change[np.minimum(offsets[:-1], len(least))] = True
    bounds = np.flatnonzero(change)
    start, size = bounds[:-1], np.diff(bounds)
    start, size = start[inside[start]], size[inside[start]]
    return {"text": np.searchsorted(offsets, start, "right") - 1, "start": start, "size": size,
            "mark": least[start], "hash": slice_hashes(data, start, start + size + length - 1, running)}


class Bwt:
    """A collection of texts as its transform: for every suffix in order, the byte before it, the two before it, and its place.

    Bytes are shifted by one, which UTF-8 leaves room for; 0 ends each text.
    ``depth`` characters decide the order, ties keep the order of places.
    """

    def __init__(self, before: np.ndarray, before_two: np.ndarray, place: np.ndarray):
        self.before, self.before_two, self.place = before, before_two, place

    @classmethod
    def of(cls, symbols: np.ndarray, first_place: int, depth: int) -> Bwt:
        """Sort the suffixes of one shard by doubling the compared length."""
        n = len(symbols)
        # Names of the first seven characters; what follows an end doesn't count.
        name, ended = np.zeros(n, np.uint64), np.zeros(n, bool)
        for i in range(7):
            here = np.zeros(n, np.uint64)
            here[: max(0, n - i)] = symbols[i:]
            here[ended] = 0
            name = name << np.uint64(9) | here
            ended |= here == 0
        reach = 7
        _, rank = np.unique(name, return_inverse=True)
        to_end = np.flatnonzero(symbols == 0)[np.searchsorted(np.flatnonzero(symbols == 0), np.arange(n))] - np.arange(n)
        while reach < depth:
            after = np.zeros(n, np.int64)
            far = np.flatnonzero(to_end >= reach)
            after[far] = rank[far + reach] + 1
            _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
            reach *= 2
        order = np.argsort(rank, kind="stable")
        # The first of two is the high byte; after an end, the second doesn't count.
        last, first = np.roll(symbols, 1), np.roll(symbols, 2)
        pair = np.where(first == 0, 0, first << np.uint16(8) | last).astype(np.uint16)
        return cls(last[order], pair[order], order + first_place)

    @staticmethod
    def merge(parts: list[Bwt], depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of all parts' suffixes in one order, and for each whether it shares ``depth`` characters with the one before.

        ``source`` says from which part each row comes.  When it is right for
        the first d characters, going through the rows in order and dealing
        them out by the two bytes before each gives the order for d + 2
        (Holt and McMillan's interleave, two steps at once).  Rows that fall
        apart in a round differ at that depth, which yields the common prefixes.
        """
        sizes = [len(p.before) for p in parts]
        n = sum(sizes)
        one, two = (np.concatenate([getattr(p, c) for p in parts]) for c in ("before", "before_two"))
        source = np.repeat(np.arange(len(parts), dtype=np.uint8 if len(parts) < 256 else np.int64), sizes)
        group = np.zeros(n, np.int32)  # rows that are equal so far
        symbol = np.empty(n, np.uint16)
        new = np.ones(n, bool)
        for before in [one] * (depth % 2) + [two] * (depth // 2):
            # The k-th row of a part stays its k-th row: only the interleave changes.
            symbol[np.argsort(source, kind="stable")] = before
            order = np.argsort(symbol, kind="stable")
            dealt_symbol, dealt_group = symbol[order], group[order]
            # All ends are equal: what follows them belongs to another text.
            np.not_equal(dealt_group[1:], dealt_group[:-1], out=new[1:])
            if before is two:
                new[1:] &= dealt_symbol[1:] & 255 != 0
            else:
                new[1:] &= dealt_symbol[1:] != 0
            new[1:] |= dealt_symbol[1:] != dealt_symbol[:-1]
            source, group = source[order], np.cumsum(new, dtype=np.int32)
        place = np.empty(n, np.int64)
        place[np.argsort(source, kind="stable")] = np.concatenate([p.place for p in parts])
        together = np.zeros(n, bool)
        together[1:] = group[1:] == group[:-1]
        return place, together


def repeated_strings(texts: np.ndarray, sizes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the texts: whether a string of ``length`` bytes starts there that a smaller owner has too."""
    n = len(sizes)
    ends = np.cumsum(sizes)
    symbols = np.insert(texts.astype(np.uint16) + np.uint16(1), ends, 0)
    bounds = np.concatenate([[0], ends + np.arange(1, n + 1)])
    parts, first = [], 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SHARD_BYTES, "right")) - 1)
        parts.append(Bwt.of(symbols[bounds[first]: bounds[last]], int(bounds[first]), length))
        first = last
    place, together = Bwt.merge(parts, length)
    text = np.repeat(np.arange(n), sizes + 1)
    whole = bounds[text + 1] - 1 - np.arange(len(symbols)) >= length
    heads = np.flatnonzero(~together)
    own = owner[text[place]]
    least = np.repeat(np.minimum.reduceat(own, heads), np.diff(np.append(heads, len(own))))
    found = np.zeros(len(symbols), bool)
    found[place] = least < own
    return (found & whole)[symbols > 0]


def remove_repeats(docs: DataFrame, length: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay) for every row, with the columns in ``carry``.

    Texts are bytes in UTF-8, and strings never reach across texts.  All
    strings are judged on the input, whether or not they are removed
    themselves.  Rows with equal ids don't count as earlier for each other;
    rows without an id come after all others.  NULL counts as empty; texts
    shorter than ``length`` stay whole.
    """
    prepare(docs.sparkSession)
    blocks, buckets = in_blocks(docs, carry, BLOCK_BYTES)

    def parts(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces of a block in order: number of the first row, ids, bytes and offsets."""
        first = 0
        for batch in chunks(iter(ordered(rows).select(["doc_id", "text"]).combine_chunks().to_batches()), "text",
                            PIECE_BYTES):
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            yield first, ids, *join_texts(batch.column("text"))
            first += batch.num_rows

    def ordered(rows: pa.Table) -> pa.Table:
        return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def identity(s: dict[str, np.ndarray]) -> np.ndarray:
        return mix(s["mark"] + mix(s["hash"]))

    def with_stretches(rows: pa.Table) -> list[tuple]:
        return [(first, ids, data, offsets, stretches(data, offsets, length)) for first, ids, data, offsets in parts(rows)]

    def distinct(pieces: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A block's distinct stretches by bucket: identity, mark, the least id that has it; and the buckets' bounds."""
        found = [(identity(s), s["mark"], ids[s["text"]]) for _, ids, _, _, s in pieces]
        which, mark, owner = (np.concatenate(x) for x in zip(*found))
        which, first = np.unique(which, return_index=True)  # rows come by id, so the first has the least
        bucket = split(mix(mark[first]), buckets)
        order = np.argsort(bucket, kind="stable")
        return which[order], mark[first][order], owner[first][order], np.searchsorted(bucket[order], np.arange(buckets + 1))

    def ask(rows: pa.Table) -> pa.Table:
        which, mark, _, bounds = distinct(with_stretches(rows))
        used = np.flatnonzero(np.diff(bounds))
        cuts = list(zip(bounds[used], bounds[used + 1]))
        return pa.table({
            "block": pa.array([rows.column("block")[0].as_py()] * len(used), pa.int32()),
            "bucket": pa.array(used, pa.int32()),
            "which": pa.array([packed(which[a:b]) for a, b in cuts], pa.binary()),
            "mark": pa.array([packed(mark[a:b].astype(np.uint32)) for a, b in cuts], pa.binary()),
        })

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        which = unpack(rows.column("which"), np.uint64)
        sizes = [len(x) for x in which]
        block = np.repeat(np.arange(len(which)), sizes)
        _, first, again = np.unique(np.concatenate(which), return_index=True, return_inverse=True)
        mark = np.concatenate(unpack(rows.column("mark"), np.uint32))[first]
        _, of_mark, kinds = np.unique(mark, return_inverse=True, return_counts=True)
        flags = (block > block[first][again]) * COPIED + (kinds[of_mark] > 1)[again] * MIXED
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"),
                         "flags": [packed(x) for x in np.split(flags.astype(np.uint8), np.cumsum(sizes)[:-1])]})

    def show(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """What a block knows of its repeats, and the texts of stretches that buckets must compare."""
        pieces = with_stretches(rows)
        which, _, owner, bounds = distinct(pieces)
        flags = np.concatenate([np.zeros(0, np.uint8), *unpack(answers.sort_by("bucket").column("flags"), np.uint8)])
        bucket = np.repeat(np.arange(buckets), np.diff(bounds))
        order = np.argsort(which)
        known, asked, sent = [], [], 0
        for first, ids, data, offsets, s in pieces:
            at = order[np.searchsorted(which, identity(s), sorter=order)]
            row, place = first + s["text"], s["start"] - offsets[s["text"]]
            whole = (flags[at] & COPIED > 0) | (ids[s["text"]] > owner[at])
            known.append((row[whole], place[whole], s["size"][whole]))
            open_ = np.flatnonzero((flags[at] == MIXED) & ~whole)
            # A text that a document has many times is sent once, with all its places.
            own, first_at, number = np.unique(at[open_], return_index=True, return_inverse=True)
            one = open_[first_at]
            sizes = s["size"][one] + length - 1
            asked.append((bucket[own], sizes, ids[s["text"]][one], gather_slices(data, s["start"][one], sizes)[0],
                          number + sent, row[open_], place[open_]))
            sent += len(one)
        block = rows.column("block")[0].as_py()
        row, place, size = (np.concatenate(x) for x in zip(*known))
        out = [{"block": block, "bucket": buckets + block, "row": packed(row), "place": packed(place), "size": packed(size)}]
        to, size, owner, text, number, row, place = (np.concatenate(x) for x in zip(*asked))
        # Texts in the order of their buckets, and their places in the order of the texts.
        order = np.argsort(to, kind="stable")
        moved = np.empty(sent, np.int64)
        moved[order] = np.arange(sent)
        text, cuts = gather_slices(text, (np.cumsum(size) - size)[order], size[order])
        to, size, owner, number = to[order], size[order], owner[order], moved[number]
        order = np.argsort(number, kind="stable")
        number, row, place = number[order], row[order], place[order]
        used, first = np.unique(to, return_index=True)
        for b, i, j in zip(used.tolist(), first, np.append(first[1:], sent)):
            at = slice(*np.searchsorted(number, [i, j]))
            out.append({"block": block, "bucket": b, "row": packed(row[at]), "place": packed(place[at]),
                        "size": packed(size[i:j]), "owner": packed(owner[i:j]),
                        "texts": packed(text[cuts[i]:cuts[j]]), "number": packed(number[at] - i)})
        return pa.Table.from_pylist(out, SHOWN)

    def compare(rows: pa.Table) -> pa.Table:
        """Strings that a bucket's texts repeat; what a block already knows, under a number of its own, passes through."""
        if rows.column("bucket")[0].as_py() >= buckets:
            return rows.select(FOUND.names)
        row, place, size, owner, number = (
            unpack(rows.column(c), np.int64) for c in ("row", "place", "size", "owner", "number"))
        texts = unpack(rows.column("texts"), np.uint8)
        sizes = np.concatenate(size)
        found = repeated_strings(np.concatenate(texts), sizes, np.concatenate(owner), length)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        change = np.ones(len(found) + 1, bool)
        change[1:-1] = found[1:] != found[:-1]
        change[offsets] = True
        runs = np.flatnonzero(change)
        start, run = runs[:-1][found[runs[:-1]]], np.diff(runs)[found[runs[:-1]]]
        text = np.searchsorted(offsets, start, "right") - 1
        # Every place of a text gets the text's runs.
        sender = np.repeat(np.arange(len(row)), [len(x) for x in row])
        sent_before = np.concatenate([[0], np.cumsum([len(x) for x in size])])[:-1]
        which = np.concatenate(number) + sent_before[sender]
        from_ = np.searchsorted(text, which, "left")
        runs_of = np.searchsorted(text, which, "right") - from_
        at = np.repeat(np.arange(len(which)), runs_of)
        picked = np.arange(len(at)) + np.repeat(from_ - np.cumsum(runs_of) + runs_of, runs_of)
        row, place = np.concatenate(row)[at], np.concatenate(place)[at] + (start - offsets[text])[picked]
        run = run[picked]
        cuts = np.searchsorted(sender[at], np.arange(len(rows) + 1))
        return pa.Table.from_pylist([
            {"block": block, "row": packed(row[a:b]), "place": packed(place[a:b]), "size": packed(run[a:b])}
            for block, a, b in zip(rows.column("block").to_pylist(), cuts, cuts[1:])], FOUND)

    def finish(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = ordered(rows)
        row, place, size = (np.concatenate(unpack(found.column(c), np.int64)) for c in ("row", "place", "size"))
        order = np.argsort(row, kind="stable")
        row, place, size = row[order], place[order], size[order]
        out = []
        for first, ids, data, offsets in parts(rows):
            a, b = np.searchsorted(row, [first, first + len(ids)])
            start = offsets[row[a:b] - first] + place[a:b]
            depth = np.bincount(start, minlength=len(data) + 1)
            depth -= np.bincount(start + size[a:b] + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            gone_before = np.concatenate([[0], np.cumsum(gone)])[offsets]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]  # texts are apart by a space that never goes
            spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
            keep = ~gone
            keep[offsets[1:] - 1] = False
            cuts = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(data[keep])])
            source = rows.slice(first, len(ids))
            out.append(pa.table({
                "doc_id": source.column("doc_id"), "n_bytes": np.diff(offsets) - 1, "n_removed": np.diff(gone_before),
                "n_spans": np.diff(spans), "kept": kept, **{c: source.column(c) for c in carry}}))
        return pa.concat_tables(out)

    by_block = blocks.groupBy("block")
    answers = by_block.applyInArrow(per_group(ask), "block int, bucket int, which binary, mark binary").groupBy(
        "bucket").applyInArrow(per_group(answer), "block int, bucket int, flags binary")
    # One plan without a cut: the shuffle that deals out the texts serves all three readers.
    found = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        per_pair(show), "block int, bucket int, row binary, place binary, size binary, owner binary, texts binary, number binary"
    ).groupBy("bucket").applyInArrow(per_group(compare), "block int, row binary, place binary, size binary")
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        per_pair(finish), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary{carried}")


@F.pandas_udf(StringType())
def as_text(kept: pd.Series) -> pd.Series:
    """Kept bytes as text; a character that lost some of its bytes goes as a whole."""
    return kept.map(lambda raw: None if raw is None else bytes(raw).decode("utf-8", "ignore"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats of 50 bytes and more cost every document, and the digest of what stays."""
    found = remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
