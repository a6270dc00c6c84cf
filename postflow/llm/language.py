"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each byte of a word from the four before it.
Counts, discounts and back-off weights stand in sorted arrays that are
searched with binary search.  A text gets the language whose model needs the
fewest bits per byte.  A limit per language, taken from training texts, marks
texts that fit none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.flat import LOWER, chunks, gather_slices, join_texts, slice_hashes, word_bounds
from postflow.llm.sampling import bounded_sample, fold
from postflow.llm.session import prepare, table

ORDER = 5
#: Bytes of a word: letters in lower case and all bytes of non-ASCII characters; others separate words.
WORD_BYTES = np.where([b >= 128 or chr(b).isalpha() for b in range(256)], LOWER, 32).astype(np.uint8)


@dataclass
class Words:
    """The distinct words of a batch, and which of them each text has."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    which: np.ndarray  # of every word in the texts: its distinct word
    bounds: np.ndarray  # of the texts among ``which``

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        raw, offsets = join_texts(column)
        data = WORD_BYTES[raw]
        starts, ends = word_bounds(data)
        _, first, which = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        return cls(data, starts[first], (ends - starts)[first], which, np.searchsorted(starts, offsets))

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Every byte of the words and the space after each, with the four bytes before it; and the words' offsets.

        A word's context starts with spaces: what stands before it doesn't count.
        """
        flat, offsets = gather_slices(self.data, self.starts, self.lengths + 1)
        place = np.arange(len(flat)) - np.repeat(offsets[:-1], np.diff(offsets))
        grams = flat.astype(np.uint64)
        for back in range(1, ORDER):
            before = np.full(len(flat), 32, np.uint64)
            before[back:] = np.where(place[back:] >= back, flat[: len(flat) - back], 32)
            grams |= before << np.uint64(8 * back)
        return grams, offsets


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney probabilities of grams of up to ``ORDER`` bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        levels = [(grams[order], counts[order].astype(float))]
        for k in range(ORDER - 1, 0, -1):
            # Below the highest order, a gram counts once for each byte seen before it.
            keys, kinds = np.unique(levels[0][0] & np.uint64((1 << 8 * k) - 1), return_counts=True)
            levels.insert(0, (keys, kinds.astype(float)))
        self.keys, self.log_p, self.contexts, self.log_backoff = [], [], [], []
        for k, (keys, count) in enumerate(levels, 1):
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(at, count)
            left = discount * np.bincount(at) / total
            lower = np.exp(self.log_prob(keys & np.uint64((1 << 8 * (k - 1)) - 1))) if k > 1 else 1 / 256
            self.log_p.append(np.log((count - discount) / total[at] + left[at] * lower))
            self.keys.append(keys)
            self.contexts.append(contexts)
            self.log_backoff.append(np.log(left))

    def log_prob(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each gram's last byte after the bytes before it."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for k in range(len(self.keys), 0, -1):
            wanted = grams[open_] & np.uint64((1 << 8 * k) - 1)
            at, found = _find(self.keys[k - 1], wanted)
            out[open_[found]] += self.log_p[k - 1][at[found]]
            open_, wanted = open_[~found], wanted[~found]
            at, found = _find(self.contexts[k - 1], wanted >> np.uint64(8))
            out[open_[found]] += self.log_backoff[k - 1][at[found]]
        out[open_] -= np.log(256)
        return out


def count_grams(docs: DataFrame) -> DataFrame:
    """lang, gram and n: how often each language's texts have each gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in np.unique(langs.astype(str)):
                words = Words.of(batch.column("text").filter(pa.array(langs == lang)))
                grams, offsets = words.grams()
                times = np.repeat(np.bincount(words.which, minlength=len(words.starts)), np.diff(offsets))
                distinct, which = np.unique(grams, return_inverse=True)
                n = np.bincount(which, times, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[KneserNey]
    limits: dict[str, float]  # most bits per byte of an accepted text

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per byte of every text (rows) under every language (columns), and the texts' lengths in bytes."""
        words = Words.of(texts)
        grams, offsets = words.grams()
        distinct, which = np.unique(grams, return_inverse=True)
        has = np.diff(words.bounds) > 0
        lengths = np.zeros(len(texts))
        bits = np.full((len(texts), len(self.models)), np.inf)
        if has.any():
            first = words.bounds[:-1][has]
            lengths[has] = np.add.reduceat((words.lengths + 1)[words.which], first)
            for i, model in enumerate(self.models):
                per_word = np.add.reduceat(model.log_prob(distinct)[which], offsets[:-1])
                bits[has, i] = -np.add.reduceat(per_word[words.which], first) / np.log(2) / lengths[has]
        return bits, lengths

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, bits per byte and acceptance of every text."""
        bits, lengths = self.bits(texts)
        lang = np.full(len(texts), "und", object)
        score, least, accepted = np.zeros(len(texts)), np.full(len(texts), np.nan), np.zeros(len(texts), bool)
        letters = np.flatnonzero(lengths > 0)
        # Non-ASCII signs look like words; a text of nothing else has no letter.
        letters = np.array([i for i in letters if _has_letter(texts[int(i)].as_py())], np.int64)
        if len(letters) and self.models:
            best = bits[letters].argmin(axis=1)
            least[letters] = bits[letters, best]
            lang[letters] = np.array(self.languages, object)[best]
            # The share of the best language's likelihood, over 64 bytes of such text at most.
            behind = (bits[letters] - least[letters, None]) * np.minimum(lengths[letters], 64)[:, None]
            score[letters] = 1 / np.exp2(-np.minimum(behind, 1000)).sum(axis=1)
            accepted[letters] = least[letters] <= [self.limits.get(x, np.inf) for x in lang[letters]]
        return lang, score, least, accepted


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def learn(docs: DataFrame, most_documents: int = 1800, accepted_share: float = 0.999) -> LanguageModel:
    """Models of all languages in ``lang``, from at most ``most_documents`` texts each.

    The bound keeps the model small enough to send to every task; more text
    hardly changes character statistics.  Every fifth text is kept out of the
    counts.  These tell how well unseen texts of a language fit its model: about
    ``accepted_share`` of them will be accepted.  A language with fewer than five
    texts has no such limit.
    """
    prepare(docs.sparkSession)
    chosen = bounded_sample(docs.where(F.length("text") > 0), "lang", most_documents)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # The ids are few by the bound above, so the texts needn't move to be picked.
    chosen = F.broadcast(chosen.withColumn("unseen", place % 5 == 0).checkpoint())
    sample = docs.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])
    counts = count_grams(sample.where("NOT unseen")).toPandas()
    languages = sorted(counts["lang"].unique())
    models = []
    for lang in languages:
        own = counts[counts["lang"] == lang]
        models.append(KneserNey(own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy()))
    model = LanguageModel(languages, models, {})
    fit = identify(sample.where("unseen"), model).join(chosen, "doc_id").where("lang = lang_pred")
    limits = fit.groupBy("lang").agg(F.percentile_approx("bits", accepted_share, 10000)).collect()
    model.limits = {lang: limit for lang, limit in limits}
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score, bits (per byte) and accepted for every row.

    Texts that are NULL, empty or without a letter get ``und``, score 0 and
    are not accepted.  Equal texts get equal results.  Other columns of
    ``docs`` are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 8 << 20):
            lang, score, bits, accepted = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score),
                 pa.array(bits, from_pandas=True), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "bits", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, bits double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three of four folds."""
    docs = table(spark, tables_dir, "documents")
    model = learn(docs.where(fold("doc_id", 4) != 2))
    return identify(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "bits", "accepted")
