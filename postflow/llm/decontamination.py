"""Finds benchmark items in documents, even with other numbers, names or units.

Words become a template: numbers, names (any capitalised word) and units turn
into typed placeholders, everything else is lower-cased without surrounding
punctuation.  Windows of five words are joined by hash with those of the
benchmark, both word for word and as templates.  Equal words always count.  Where only the templates
are equal, the values behind the placeholders must correspond one to one along
the alignment of the document with the item: a question whose "12 apples" became
"7 apples" throughout is caught, a text that merely has numbers in the same
places is not.

Templates that are nearly all placeholders, such as "7 km minus 3 km", are too
common to find items by.  They are only compared where other windows have
aligned a document with an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.flat import LOWER, chunks, join_texts, mix, slice_hashes, word_bounds
from postflow.llm.quality_rules import let
from postflow.llm.session import prepare, table

WINDOW = 5
#: With fewer ordinary words, a template is loose: it confirms an alignment but can't find one.
LEAST_WORDS = 2
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
    "ounce ounces pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent "
    "degree degrees watt watts volt volts joule joules"
).split()
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
FILTER_BITS = 22


def _is(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


DIGIT = _is(b"0123456789")
CAPITAL = _is(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _is(b"abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode() + b" ", np.uint8)
    return np.sort(slice_hashes(data, *word_bounds(data)))


def template_windows(column: pa.Array, maybe: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Windows of the texts: text, place (first word), hash, and the values behind placeholders.

    Every window has a row for its words, without placeholders, and one for its
    template if that differs; ``loose`` marks templates of few ordinary words.
    ``maybe`` says by the first bits of a hash which rows are wanted.
    ``values`` has a row per window and a column per word, and ``is_slot``
    tells which of them count.
    """
    data, offsets = join_texts(column)
    starts, ends = word_bounds(data)
    first_word = np.searchsorted(starts, offsets)
    n = len(starts)
    if n < WINDOW:
        none = np.zeros(0, np.int64)
        return {"text": none, "place": none, "hash": none, "loose": np.zeros(0, bool),
                "values": np.zeros((0, WINDOW), np.int64), "is_slot": np.zeros((0, WINDOW), bool)}
    # All punctuation around a word goes; of a word that is nothing else, the last mark stays.
    plain = np.concatenate([[-1], np.flatnonzero(~PUNCTUATION[data]), [len(data)]])
    head = np.minimum(plain[np.searchsorted(plain, starts)], ends - 1)
    tail = np.maximum(plain[np.searchsorted(plain, ends) - 1] + 1, head + 1)
    value = slice_hashes(LOWER[data], head, tail)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    number = digits[tail] > digits[head]
    units = _unit_hashes()
    unit = units[np.minimum(np.searchsorted(units, value), len(units) - 1)] == value
    # Whether a capitalised word that opens a sentence is a name can't be told; as
    # placeholders, "Then" must correspond to "Then" as "Alice" does to "Bob".
    name = CAPITAL[data[head]] & SMALL[data[np.minimum(head + 1, len(data) - 1)]] & ~number
    slot = number | unit | name
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, value)))

    count = n - WINDOW + 1
    text = np.searchsorted(first_word, np.arange(n), "right") - 1

    def over_window(words: np.ndarray) -> np.ndarray:
        total = np.zeros(count, np.uint64)
        for i in range(WINDOW):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i: i + count]
        return mix(total)

    slots = np.concatenate([[0], np.cumsum(slot)])
    n_slots = slots[WINDOW:] - slots[:-WINDOW]
    whole = text[:count] == text[WINDOW - 1:]

    def rows(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if maybe is not None:
            wanted = wanted & maybe[hashes >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(wanted)
        return at, hashes[at]

    exact, exact_hash = rows(over_window(value), whole)
    alike, alike_hash = rows(over_window(template), whole & (n_slots > 0))
    at = np.concatenate([exact, alike])
    words = at[:, None] + np.arange(WINDOW)
    is_template = np.arange(len(at)) >= len(exact)
    return {"text": text[at], "place": at - first_word[text[at]],
            "hash": np.concatenate([exact_hash, alike_hash]).view(np.int64),
            "loose": is_template & (n_slots[at] > WINDOW - LEAST_WORDS),
            "values": value[words].view(np.int64), "is_slot": slot[words] & is_template[:, None]}


def _windows(rows: DataFrame, key: str, maybe: np.ndarray | None = None) -> DataFrame:
    """key, place, hash, loose and slots of the windows of ``rows``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            w = template_windows(batch.column("text"), maybe)
            ends = np.concatenate([[0], np.cumsum(w["is_slot"].sum(axis=1))]).astype(np.int32)
            slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(w["values"][w["is_slot"]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(w["text"])), pa.array(w["place"]), pa.array(w["hash"]),
                 pa.array(w["loose"]), slots],
                [key, "place", "hash", "loose", "slots"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(find, f"{key} {kind}, place long, hash long, loose boolean, slots array<long>")


def _consistent_places(windows: Column) -> Column:
    """Places of the windows of an alignment whose values all correspond one to one."""

    def repeated(values: Column) -> Column:
        return let(F.array_sort(values), lambda v: F.filter(v, lambda x, i: x == F.get(v, i - 1)))

    def places(twice: Column) -> Column:
        good = F.filter(windows, lambda w: ~F.arrays_overlap(w["pairs"]["item"], twice["item"])
                        & ~F.arrays_overlap(w["pairs"]["doc"], twice["doc"]))
        return F.transform(good, lambda w: w["place"])

    pairs = F.array_distinct(F.flatten(F.transform(windows, lambda w: w["pairs"])))
    return let(let(pairs, lambda p: F.struct(repeated(p["item"]).alias("item"), repeated(p["doc"]).alias("doc"))), places)


def _n_places(aligned: DataFrame) -> DataFrame:
    """n_found: how many windows of an item the alignments with a document have in ``places`` together."""
    return aligned.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_found"))


def _rarest_windows(wanted: DataFrame, seen: DataFrame, sizes: DataFrame, coverage: float) -> DataFrame:
    """item_id and hash of the windows of which every document that holds the item has at least one.

    A document may lack some of an item's windows, so one more than that will
    do.  Taking those that are rarest in the documents keeps texts apart that
    merely share a common phrase.
    """
    often = wanted.join(seen.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "hash", "left").groupBy(
        "item_id", "place").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.collect_set("hash").alias("hashes"))
    # Loose windows are not among those that find documents, so they count as lacking too.
    lacking = F.col("n_windows") - F.ceil(F.col("n_windows") * coverage - 1e-9) + F.col("n_loose")
    ranked = often.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("n", "place")))
    return ranked.join(sizes, "item_id").where(F.col("rank") <= lacking + 1).select(
        "item_id", F.explode("hashes").alias("hash")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """doc_id, item_id, n_windows, n_found and coverage for every document that holds an item.

    A document holds an item if it has at least ``coverage`` of the item's
    windows.  Windows with the same words always count, those with changed
    values unless a value contradicts others of the alignment.  Items with equal texts count as one, under their smallest
    item_id.  Items of fewer than five words are too short to tell and never
    match.  NULL and empty texts have no windows; rows that share a doc_id are
    one document.  Other columns are ignored.

    Documents send only windows that pass a filter of 2**22 bits made from the
    benchmark, whatever its size; the join itself is exact.
    """
    prepare(docs.sparkSession)
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    wanted = _windows(items, "item_id").checkpoint()
    sizes = wanted.groupBy("item_id").agg(
        F.countDistinct("place").alias("n_windows"), F.count_if("loose").alias("n_loose"))
    bits = wanted.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()["bit"]
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[bits.to_numpy(np.int64)] = True

    seen = _windows(docs, "doc_id", maybe).checkpoint()
    window = F.struct(F.col("w.place").alias("place"), F.arrays_zip(
        F.col("w.slots").alias("item"), F.col("d.slots").alias("doc")).alias("pairs"))
    firm, firm_wanted = seen.where("NOT loose"), wanted.where("NOT loose")
    probes = _rarest_windows(firm_wanted, firm, sizes, coverage)
    candidates = firm.select("doc_id", "hash").distinct().join(probes, "hash").select("doc_id", "item_id").distinct()
    met = candidates.join(firm_wanted, "item_id").alias("w").join(
        firm.alias("d"), F.col("w.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("w.hash") == F.col("d.hash")),
    ).select("w.doc_id", "item_id", (F.col("d.place") - F.col("w.place")).alias("shift"), window.alias("window"))
    # An alignment has two rows per window of the item at most, so these lists stay short.
    aligned = met.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("window").alias("windows")).checkpoint()

    # Loose windows matter only to pairs that reach the coverage if all of them fit.
    within_reach = _n_places(aligned.withColumn("places", F.col("windows.place"))).join(sizes, "item_id").where(
        (F.col("n_found") + F.col("n_loose")) / F.col("n_windows") >= coverage).select(
        F.col("doc_id").alias("_doc"), F.col("item_id").alias("_item"), "n_loose")
    likely = aligned.join(within_reach, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("item_id") == F.col("_item")))
    likely = likely.select("doc_id", "item_id", "shift", "windows", "n_loose").checkpoint()
    places = likely.where("n_loose > 0").select("doc_id", "item_id", "shift").join(
        wanted.where("loose").select("item_id", "place", "hash", "slots"), "item_id").alias("w")
    confirmed = places.join(
        seen.where("loose").alias("d"),
        F.col("w.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("w.hash") == F.col("d.hash"))
        & (F.col("w.place") + F.col("w.shift") == F.col("d.place")),
    ).select("w.doc_id", "item_id", "shift", F.array(window).alias("windows"))
    complete = likely.drop("n_loose").unionByName(confirmed).groupBy("doc_id", "item_id", "shift").agg(
        F.flatten(F.collect_list("windows")).alias("windows"))
    found = _n_places(complete.withColumn("places", _consistent_places(F.col("windows"))))
    return found.join(sizes, "item_id").withColumn("coverage", F.col("n_found") / F.col("n_windows")).where(
        F.col("coverage") >= coverage).select("doc_id", "item_id", "n_windows", "n_found", "coverage")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
