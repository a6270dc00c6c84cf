"""Audits how the sources of a language differ: the distance of each pair, and the terms that set a source apart.

Term frequencies come from single-pass in-memory indexing.  A task gathers the
postings of its documents (term, source, occurrences) until its memory is full,
then spills them as a run in the order of terms, cut by a hash of the term.  All
runs of one hash shard are merged with a heap into frequencies.

Most terms are missing from most sources.  There, a source has the same smoothed
probability for all of them, so the distance of two sources starts from a single
product, and only terms that one of them has correct it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.blocks import packed, split, unpack
from postflow.llm.flat import LOWER, chunks, distinct_slices, join_texts, mix, slice_hashes
from postflow.llm.session import prepare, table

IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
#: Probabilities are whole parts of this.
PARTS = 1_000_000_000
SMOOTHING = 5
#: Text per hash shard of the index.
SHARD_BYTES = 32 << 20
RUN = "lang string, shard int, terms binary, documents binary, sources array<string>, ends binary, source binary, n binary"
FREQUENCIES = "lang string, shard int, term string, documents long, postings array<struct<source string, n long>>"


class Tally:
    """How often keys occurred.  New ones are sorted in once they outnumber the known ones."""

    def __init__(self):
        self.parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def __len__(self) -> int:
        return sum(len(keys) for keys, _ in self.parts)

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        if len(self) > 2 * len(self.parts[0][0]) + (1 << 18):
            self.parts = [self.sums()]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys, sorted, and their counts."""
        return _add_up(*map(np.concatenate, zip(*self.parts)))


def _add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


class Postings:
    """An index of some documents in memory: how often each source has each term, and how many documents do."""

    def __init__(self):
        self.terms: dict[bytes, int] = {}
        self.groups: dict[tuple[str, str], int] = {}
        self.langs: dict[str, int] = {}
        self.counts = Tally()  # occurrences by term * 2**24 + group
        self.documents = Tally()  # documents by term * 2**24 + language

    def __len__(self) -> int:
        return len(self.counts) + len(self.documents)

    def add(self, texts: pa.Array, langs: list[str], sources: list[str]) -> None:
        data, offsets = join_texts(texts)
        data = LOWER[data]
        inside = np.concatenate([[False], IS_LETTER[data], [False]])
        bounds = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = bounds[0::2], bounds[1::2]
        first, which = distinct_slices(data, starts, ends)
        raw = data.tobytes()
        ids = np.array([self.terms.setdefault(raw[starts[i]: ends[i]], len(self.terms)) for i in first], np.int64)
        term = ids[which] << 24
        text = np.searchsorted(offsets, starts, "right") - 1
        group = np.array([self.groups.setdefault(g, len(self.groups)) for g in zip(langs, sources)], np.int64)
        lang = np.array([self.langs.setdefault(x, len(self.langs)) for x in langs], np.int64)
        self.counts.add(term | group[text])
        # A document counts once for each of its terms.
        once = np.unique(which * len(offsets) + text)
        at, text = np.divmod(once, len(offsets))
        self.documents.add(ids[at] << 24 | lang[text])

    def run(self, shards: int) -> Iterator[dict]:
        """The postings in the order of terms, a row for each language and shard."""
        terms = np.array(list(self.terms), object)
        flat = np.frombuffer(b"".join(terms), np.uint8)
        cuts = np.cumsum([0, *map(len, terms)])
        shard = split(mix(slice_hashes(flat, cuts[:-1], cuts[1:])), shards)
        rank = np.empty(len(terms), np.int64)
        rank[np.argsort(terms, kind="stable")] = np.arange(len(terms))
        names = list(self.groups)
        lang_of = np.array([self.langs[lang] for lang, _ in names], np.int64)

        def ordered(found: tuple[np.ndarray, np.ndarray], lang: np.ndarray) -> tuple[np.ndarray, ...]:
            """Terms, the rest of the keys, values and parts (language and shard), by part and then by term."""
            term, low = found[0] >> 24, found[0] & 0xFFFFFF
            part = lang[low] * shards + shard[term]
            order = np.lexsort([rank[term], part])
            return term[order], low[order], found[1][order], part[order]

        term, _, documents, part = ordered(self.documents.sums(), np.arange(len(self.langs)))
        posted, group, n, posted_part = ordered(self.counts.sums(), lang_of)
        for lang, number in self.langs.items():
            own = np.flatnonzero(lang_of == number)
            place = np.zeros(len(names), np.int32)
            place[own] = np.arange(len(own))
            for s in range(shards):
                a, b = np.searchsorted(part, [number * shards + s, number * shards + s + 1])
                if a == b:
                    continue
                c, d = np.searchsorted(posted_part, [number * shards + s, number * shards + s + 1])
                last = np.append(posted[c + 1: d] != posted[c: d - 1], True)
                yield {"lang": lang, "shard": s, "terms": b" ".join(terms[term[a:b]]), "documents": packed(documents[a:b]),
                       "sources": [names[g][1] for g in own], "ends": packed(np.flatnonzero(last) + 1),
                       "source": packed(place[group[c:d]]), "n": packed(n[c:d])}


def _merge_runs(rows: pa.Table) -> pa.Table:
    """The frequencies of one language and shard from its runs."""
    terms = [x.as_py().split(b" ") for x in rows.column("terms")]
    runs = ([(t, r, i) for i, t in enumerate(run)] for r, run in enumerate(terms))
    place = [np.empty(len(run), np.int64) for run in terms]
    merged: list[bytes] = []
    for term, r, i in heapq.merge(*runs):
        if not merged or merged[-1] != term:
            merged.append(term)
        place[r][i] = len(merged) - 1
    names = sorted({s for run in rows.column("sources").to_pylist() for s in run})
    code = {s: i for i, s in enumerate(names)}
    documents = np.zeros(len(merged), np.int64)
    keys, counts = [], []
    for at, docs, sources, ends, source, n in zip(
            place, unpack(rows.column("documents"), np.int64), rows.column("sources").to_pylist(),
            unpack(rows.column("ends"), np.int64), unpack(rows.column("source"), np.int32), unpack(rows.column("n"), np.int64)):
        documents[at] += docs
        term = np.repeat(at, np.diff(ends, prepend=0))
        keys.append(term * len(names) + np.array([code[s] for s in sources])[source])
        counts.append(n)
    key, total = _add_up(np.concatenate(keys), np.concatenate(counts))
    ends = np.searchsorted(key, np.arange(len(merged) + 1) * len(names)).astype(np.int32)
    posting = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(key % len(names))), pa.array(total)], ["source", "n"])
    return pa.table({
        "lang": pa.array([rows.column("lang")[0].as_py()] * len(merged)), "shard": pa.array([rows.column("shard")[0].as_py()] * len(merged), pa.int32()),
        "term": pa.array(merged, pa.binary()).cast(pa.string()), "documents": documents,
        "postings": pa.ListArray.from_arrays(pa.array(ends), posting)})


def term_frequencies(docs: DataFrame, shards: int, most_postings: int = 2_000_000) -> DataFrame:
    """lang, shard, term, documents and postings (source and n) of every term of every language.

    Terms are the longest runs of Latin letters and characters beyond ASCII, with
    A-Z in lower case.  A task spills its index when it has ``most_postings``.
    """
    prepare(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = Postings()
        schema = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("terms", pa.binary()), ("documents", pa.binary()),
                            ("sources", pa.list_(pa.string())), ("ends", pa.binary()), ("source", pa.binary()), ("n", pa.binary())])
        for batch in chunks(batches, "text", 1 << 20):
            postings.add(batch.column("text"), batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            if len(postings) > most_postings:
                yield pa.RecordBatch.from_pylist(list(postings.run(shards)), schema)
                postings = Postings()
        yield pa.RecordBatch.from_pylist(list(postings.run(shards)), schema)

    return docs.select("text", "lang", "source").mapInArrow(index, RUN).groupBy("lang", "shard").applyInArrow(
        _merge_runs, FREQUENCIES)


def _probability(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The smoothed share of a term in whole parts, rounded down, plus one.

    Long division in three steps keeps every number within 64 bits.
    """
    rest, by = n + SMOOTHING, total + SMOOTHING * terms
    whole = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // by
        rest = rest % by
    return whole + 1


def _compare(rows: pa.Table, groups: pa.Table, most_terms: int) -> pa.Table:
    """What the terms of one shard add to the distances of all pairs of sources, and each source's terms with the greatest lead over the language."""
    groups = groups.sort_by("source")
    names, total = groups.column("source"), np.asarray(groups.column("total"))
    terms, size = groups.column("terms")[0].as_py(), len(groups)
    absent = _probability(np.zeros(size, np.int64), total, terms)
    postings = rows.column("postings").combine_chunks()
    ends = np.asarray(postings.offsets) - postings.offsets[0].as_py()
    flat = postings.flatten()
    source = np.asarray(pc.index_in(flat.field("source"), names.combine_chunks()), np.int64)
    n = np.asarray(flat.field("n"))
    p = _probability(n, total[source], terms)
    term = np.repeat(np.arange(len(rows)), np.diff(ends))
    in_lang = np.zeros(len(rows), np.int64)
    np.add.at(in_lang, term, n)
    lead = p - _probability(in_lang, total.sum(), terms)[term]

    apart = np.abs(absent[:, None] - absent)
    distance = len(rows) * apart
    step = max(1, (1 << 22) // size)
    for a in range(0, len(rows), step):
        c, d = ends[a], ends[min(a + step, len(rows))]
        here = np.tile(absent, (min(step, len(rows) - a), 1))
        here[term[c:d] - a, source[c:d]] = p[c:d]
        has = np.zeros(here.shape, bool)
        has[term[c:d] - a, source[c:d]] = True
        for i in range(size):
            # Terms of source i correct its distance to all others; those that both have, once.
            own = has[:, i]
            correction = np.abs(here[own] - here[own, i, None]) - apart[i]
            correction[has[own] & (np.arange(size) < i)] = 0
            correction = correction.sum(axis=0)
            distance[i] += correction
            distance[:, i] += correction
    first, second = np.nonzero(~np.eye(size, dtype=bool))
    leads = np.flatnonzero(lead > 0)
    spelling = np.empty(len(rows), np.int64)
    spelling[np.asarray(pc.sort_indices(rows.column("term")))] = np.arange(len(rows))
    leads = leads[np.lexsort([spelling[term[leads]], -lead[leads], source[leads]])]
    leads = leads[np.arange(len(leads)) - np.searchsorted(source[leads], source[leads]) < most_terms]
    return pa.table({
        "lang": pa.array([groups.column("lang")[0].as_py()] * (len(first) + len(leads)), pa.string()),
        "source": pa.chunked_array([*names.take(pa.array(first)).chunks, *names.take(pa.array(source[leads])).chunks], pa.string()),
        "part": pa.array(["pair"] * len(first) + ["term"] * len(leads), pa.string()),
        "item": pa.chunked_array([*names.take(pa.array(second)).chunks, *rows.column("term").take(pa.array(term[leads])).chunks], pa.string()),
        "value": np.concatenate([distance[first, second], lead[leads]])})


def audit_sources(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank: how every source differs from the others of its language.

    Only terms in at least ``least_documents`` documents of the language count.
    A source's probability of a term is smoothed by five occurrences and given in
    billionths.  Part ``pair`` has a row for every other source, with the sum of
    the differences over all terms.  Part ``term`` has the up to ``most_terms``
    terms by which the source exceeds its whole language most.  Ranks go by
    falling value, then by item.

    NULL texts, languages and sources count as empty.  Sources without any term
    are compared like others; where a language has no term, all differences are 0.
    Repeated rows are documents of their own.  Other columns are ignored.
    """
    prepare(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups = docs.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("size")).checkpoint()
    shards = max(1, math.ceil((groups.agg(F.sum("size")).first()[0] or 0) / SHARD_BYTES))
    kept = term_frequencies(docs, shards).where(F.col("documents") >= least_documents).checkpoint()

    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = kept.select("lang", F.explode("postings").alias("p")).groupBy("lang", F.col("p.source").alias("source")).agg(
        F.sum("p.n").alias("total"))
    sized = groups.select("lang", "source").join(terms, "lang").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sized = sized.join(kept.select("lang", "shard").distinct(), "lang")
    sized = sized.toDF(*sized.columns)

    def compare(rows: pa.Table, groups: pa.Table) -> pa.Table:
        return _compare(rows, groups, most_terms)

    found = kept.groupBy("lang", "shard").cogroup(sized.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    # Languages without a term have pairs too.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= most_terms))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(table(spark, tables_dir, "documents"))
