"""Language-model scores by prediction by partial matching (PPM).

A trie holds, for every context of up to five bytes, how often each byte
followed it in the training texts.  A text's probability is the product over
its bytes: a byte that its longest known context has seen gets its share
there; otherwise the model escapes to the next shorter context, leaving out
the bytes that the longer one had offered (exclusion).  The weight of an escape
is the number of different bytes seen (method C).

The trie is as large as the corpus makes it, so it stays distributed: contexts
that end in the same two bytes share a bucket, and each block of documents asks
the buckets for the code lengths of the contexts that it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.blocks import in_blocks, packed, split, unpack
from postflow.llm.flat import IS_SPACE, LOWER, chunks, join_texts, mix, slice_hashes, word_bounds
from postflow.llm.sampling import fold
from postflow.llm.session import prepare, table

ORDER = 5
END = 10
#: Stands for the end of a text among the hashes of words.
END_WORD = np.uint64(0xE0D0_E0D0_E0D0_E0D0)
ASKED = "block int, bucket int, grams binary, gram_counts binary, words binary, word_counts binary"
ANSWERED = "block int, bucket int, log_p binary, counts binary, tokens long, kinds long"


class Symbols:
    """Texts as the model reads them: lower-case words, a space between them, a line end at the end."""

    def __init__(self, column: pa.Array):
        raw, offsets = join_texts(column)
        data = LOWER[raw]
        space = IS_SPACE[data]
        keep = ~space
        keep[1:] |= keep[:-1]
        keep[offsets[:-1]] = ~space[offsets[:-1]]
        kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
        keep[offsets[1:][kept[1:] == kept[:-1]] - 1] = True  # a text without words still has its end
        data[space] = 32
        self.data = data[keep]
        self.bounds = kept + np.concatenate([[0], np.cumsum(kept[1:] == kept[:-1])])
        self.data[self.bounds[1:] - 1] = END

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the offsets of the texts among them."""
        starts, ends = word_bounds(self.data)
        return slice_hashes(self.data, starts, ends), np.searchsorted(starts, self.bounds)

    def grams(self) -> np.ndarray:
        """Each byte with its context: the latest byte before it in the highest place, the byte itself in the lowest."""
        out = self.data.astype(np.uint64)
        first = self.bounds[:-1]
        for back in range(1, ORDER + 1):
            before = np.full(len(self.data), END, np.uint8)
            before[back:] = self.data[:-back]
            for place in range(back):  # what stands before a text doesn't count
                at = first + place
                before[at[at < self.bounds[1:]]] = END
            out |= before.astype(np.uint64) << np.uint64(8 * (ORDER + 1 - back))
        return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams, sorted, and which of them each gram is.

    Texts seldom have more than 128 different bytes.  Then six bytes fit 42 bits
    beside a place of 22 bits, and sorting plain numbers orders the places too,
    several times faster than an index sort.
    """
    present = np.bincount((grams & np.uint64(255)).astype(np.uint8), minlength=256) > 0
    present[END] = True
    if present.sum() > 128 or len(grams) > 1 << 22:
        return np.unique(grams, return_inverse=True)
    code = (np.cumsum(present) - 1).astype(np.uint64)
    short = np.zeros(len(grams), np.uint64)
    for i in range(ORDER, -1, -1):
        short = short << np.uint64(7) | code[(grams >> np.uint64(8 * i)).astype(np.uint8)]
    order = np.sort(short << np.uint64(22) | np.arange(len(grams), dtype=np.uint64))
    places = (order & np.uint64((1 << 22) - 1)).astype(np.int64)
    short = order >> np.uint64(22)
    new = np.concatenate([[True], short[1:] != short[:-1]])[: len(short)]
    which = np.empty(len(grams), np.int64)
    which[places] = np.cumsum(new) - 1
    return grams[places[new]], which


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


class Level:
    """All contexts of one length: their entries (context and byte) with counts, and totals per context."""

    def __init__(self, entries: np.ndarray, counts: np.ndarray):
        self.entries, self.counts = entries, counts
        self.contexts, self.node = np.unique(entries >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(self.node, counts, len(self.contexts))
        self.kinds = np.bincount(self.node, minlength=len(self.contexts)).astype(float)

    def find(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _find(self.entries, entries)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shorten(entries: np.ndarray) -> np.ndarray:
    """Entries without the oldest byte of their context."""
    return (entries >> np.uint64(16)) << np.uint64(8) | (entries & np.uint64(255))


def log_probabilities(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each wanted gram's byte after its context.

    ``grams`` (sorted) and ``counts`` hold all training grams whose contexts end
    like those of ``wanted``; ``pairs[a, b]`` counts byte b after byte a in all
    training texts.
    """
    levels = [(grams, counts)]
    for _ in range(ORDER - 2):
        levels.append(_sum_by_key(_shorten(levels[-1][0]), levels[-1][1]))
    flat = np.flatnonzero(pairs)
    levels.append((flat.astype(np.uint64), pairs.ravel()[flat]))
    single = pairs.sum(axis=0)
    levels.append((np.flatnonzero(single).astype(np.uint64), single[single > 0]))
    levels = [Level(*x) for x in levels]

    out = np.zeros(len(wanted))
    left = np.arange(len(wanted))
    entry = wanted.copy()
    total, kinds = np.full(len(wanted), np.nan), np.full(len(wanted), np.nan)
    for i, level in enumerate(levels):
        at, known = _find(level.contexts, entry >> np.uint64(8))
        # Without an escape from a longer context nothing is excluded yet.
        fresh = known & np.isnan(total)
        total[fresh], kinds[fresh] = level.total[at[fresh]], level.kinds[at[fresh]]
        place, seen = level.find(entry)
        seen &= known
        out[left[seen]] += np.log10(level.counts[place[seen]] / (total[seen] + kinds[seen]))
        escape = known & ~seen & (kinds > 0)
        out[left[escape]] += np.log10(kinds[escape] / (total[escape] + kinds[escape]))
        if i + 1 == len(levels):
            break
        # What remains in the next shorter context once this one's bytes are left out.
        below = levels[i + 1]
        where, _ = below.find(_shorten(level.entries))
        excluded = np.bincount(level.node, below.counts[where], len(level.contexts)) if len(where) else np.zeros(0)
        parent, _ = _find(below.contexts, level.contexts >> np.uint64(8))
        escaped = known & ~seen
        node = at[escaped]
        total[escaped] = below.total[parent[node]] - excluded[node]
        kinds[escaped] = below.kinds[parent[node]] - level.kinds[node]
        keep = ~seen
        left, entry, total, kinds = left[keep], _shorten(entry[keep]), total[keep], kinds[keep]
    rest = max(1, 256 - (levels[-1].kinds[0] if len(levels[-1].kinds) else 0))
    out[left[~seen]] -= np.log10(rest)
    return out


def byte_pairs(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other one; 256 x 256 numbers, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in chunks(batches, "text"):
            s = Symbols(batch.column("text"))
            before = np.concatenate([[END], s.data[:-1]]).astype(np.int64)
            before[s.bounds[:-1]] = END
            total += np.bincount(before << 8 | s.data, minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = np.zeros((256, 256), np.int64)
    for pair, n in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair >> 8, pair & 255] = n
    return pairs


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Scores of all rows of ``docs``; rows where the SQL condition ``training`` holds teach the model.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    ``score`` is the model's log10 probability of the text in lower case, with
    single spaces.  For comparison, ``base_score`` is that of a unigram model of
    words with 0.1 added to each count; its tokens are the words and one end.
    NULL and empty texts have the end only.  Repeated rows give repeated rows.
    Without training texts every byte is equally likely.
    """
    prepare(docs.sparkSession)
    pairs = byte_pairs(docs.where(training))
    blocks, buckets = in_blocks(docs)
    blocks = blocks.withColumn("training", F.expr(training))

    def parts(rows: pa.Table) -> Iterator[tuple[pa.RecordBatch, Symbols]]:
        # Sorted, so that both passes over a block see the same pieces.
        for batch in chunks(iter(rows.combine_chunks().to_batches()), "text", 3 << 20):
            yield batch, Symbols(batch.column("text"))

    def block_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct grams and words of a block with their training counts."""
        grams, words = [], [(np.array([END_WORD]), np.zeros(1, np.int64))]
        for batch, s in parts(rows):
            taught = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
            hashes, bounds = s.words()
            words.append((np.array([END_WORD]), np.array([taught.sum()])))
            for found, keys, sizes in ((grams, s.grams(), np.diff(s.bounds)), (words, hashes, np.diff(bounds))):
                of_taught = np.repeat(taught, sizes)
                found.append(_distinct(keys[of_taught]))
                rest, _ = _distinct(keys[~of_taught])
                found.append((rest, np.zeros(len(rest), np.int64)))
        return (*_sum_by_key(*map(np.concatenate, zip(*grams))), *_sum_by_key(*map(np.concatenate, zip(*words))))

    def by_bucket(keys: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def gram_bucket(grams: np.ndarray) -> np.ndarray:
        return split(mix(grams >> np.uint64(8 * (ORDER - 1))), buckets)

    def ask(rows: pa.Table) -> pa.Table:
        grams, gram_counts, words, word_counts = block_keys(rows)
        g, gb = by_bucket(grams, gram_bucket(grams))
        w, wb = by_bucket(words, split(words, buckets))
        block = rows.column("block")[0].as_py()
        return pa.table({
            "block": pa.array([block] * buckets, pa.int32()), "bucket": pa.array(range(buckets), pa.int32()),
            "grams": [packed(grams[g[a:b]]) for a, b in zip(gb, gb[1:])],
            "gram_counts": [packed(gram_counts[g[a:b]].astype(np.uint32)) for a, b in zip(gb, gb[1:])],
            "words": [packed(words[w[a:b]]) for a, b in zip(wb, wb[1:])],
            "word_counts": [packed(word_counts[w[a:b]].astype(np.uint32)) for a, b in zip(wb, wb[1:])],
        })

    def answer(rows: pa.Table) -> pa.Table:
        grams, words = unpack(rows.column("grams"), np.uint64), unpack(rows.column("words"), np.uint64)
        wanted, which = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(which, np.concatenate(unpack(rows.column("gram_counts"), np.uint32)), len(wanted))
        seen = counts > 0
        log_p = log_probabilities(wanted, wanted[seen], counts[seen], pairs).astype(np.float32)[which]
        distinct, word = np.unique(np.concatenate(words), return_inverse=True)
        known = np.bincount(word, np.concatenate(unpack(rows.column("word_counts"), np.uint32)), len(distinct))
        n = len(grams)
        return pa.table({
            "block": rows.column("block"), "bucket": rows.column("bucket"),
            "log_p": [packed(x) for x in np.split(log_p, np.cumsum([len(x) for x in grams])[:-1])],
            "counts": [packed(x) for x in np.split(known[word].astype(np.uint32), np.cumsum([len(x) for x in words])[:-1])],
            "tokens": pa.array([int(known.sum())] * n), "kinds": pa.array([int((known > 0).sum())] * n),
        })

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        grams, _, words, _ = block_keys(rows)
        log_p, counts = np.zeros(len(grams)), np.zeros(len(words))
        log_p[by_bucket(grams, gram_bucket(grams))[0]] = np.concatenate(unpack(answers.column("log_p"), np.float32))
        counts[by_bucket(words, split(words, buckets))[0]] = np.concatenate(unpack(answers.column("counts"), np.uint32))
        tokens = sum(answers.column("tokens").to_pylist())
        log_total = np.log10(tokens + 0.1 * (sum(answers.column("kinds").to_pylist()) + 1))
        end = counts[np.searchsorted(words, END_WORD)]
        out = []
        for batch, s in parts(rows):
            keys, which = _distinct_grams(s.grams())
            hashes, bounds = s.words()
            score = np.add.reduceat(log_p[np.searchsorted(grams, keys)][which], s.bounds[:-1])
            c = np.append(counts[np.searchsorted(words, hashes)], 0)
            sums = np.concatenate([[0], np.cumsum(np.log10(c + 0.1))])[bounds]
            known = np.concatenate([[0], np.cumsum(c > 0)])[bounds]
            n_tokens = np.diff(bounds) + 1
            base = np.diff(sums) + np.log10(end + 0.1) - n_tokens * log_total
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "n_tokens": n_tokens, "n_known": np.diff(known) + int(end > 0),
                "train_tokens": np.full(len(score), tokens), "base_score": base, "score": score}))
        return pa.concat_tables(out)

    answers = blocks.groupBy("block").applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(answer, ANSWERED)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learnt from nine of ten folds."""
    docs = table(spark, tables_dir, "documents")
    scores = score_texts(docs, "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 10, 0) != 0")
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
