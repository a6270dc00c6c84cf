"""A quality classifier that learns from document labels which passages matter.

Attention-based multiple-instance learning: a document is a bag of passages of
64 words.  Each passage is encoded as a vector, a gated attention network
weighs the passages, and a logistic layer scores the weighted sum.  Only the
document's label is known in training, so the attention learns to look at the
passages that decide it, such as a run of junk after a clean opening.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.flat import LOWER, chunks, join_texts, slice_hashes, word_bounds
from postflow.llm.sampling import bounded_sample, fold
from postflow.llm.session import prepare, table

PASSAGE_WORDS = 64
HASHED = 64
#: Kinds of bytes whose shares describe a passage.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", " \t\r\x0b\f", ".,", "!?",
         "#*$%&", "|<>", "'\"()[]{}:;-_/\\@=+^~`")


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, len(KINDS), np.int64)
    for i, characters in enumerate(KINDS):
        kind[[ord(c) for c in characters]] = i
    return kind


BYTE_KIND = _byte_kinds()
WIDTH = len(KINDS) + 1 + 6 + HASHED


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A vector per passage, and the offsets of the texts among them.

    Every text has a passage, without words if need be.  The vectors hold the
    shares of kinds of bytes, figures on word lengths and repetition, and a
    histogram of hashed lower-case words.
    """
    data, offsets = join_texts(column)
    starts, ends = word_bounds(data)
    first_word = np.searchsorted(starts, offsets)
    words = np.diff(first_word)
    bags = np.maximum(1, -(-words // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(bags)])
    text = np.repeat(np.arange(len(words)), words)
    of_word = bounds[text] + (np.arange(len(starts)) - first_word[text]) // PASSAGE_WORDS
    n = int(bounds[-1])
    out = np.zeros((n, WIDTH), np.float32)
    if not len(starts):
        return out, bounds
    count = np.maximum(1, np.bincount(of_word, minlength=n))
    # A byte belongs to the passage of the last word that started before it.
    of_byte = np.repeat(of_word, np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    kinds = np.bincount(of_byte * (len(KINDS) + 1) + BYTE_KIND[data], minlength=n * (len(KINDS) + 1))
    kinds = kinds.reshape(n, -1)
    base = len(KINDS) + 1
    out[:, :base] = np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True)))
    lengths = (ends - starts).astype(float)
    mean = np.bincount(of_word, lengths, n) / count
    spread = np.bincount(of_word, lengths**2, n) / count - mean**2
    hashes = slice_hashes(LOWER[data], starts, ends)
    same = np.zeros(len(starts), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((hashes, of_word))
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
    out[:, base] = np.log1p(mean) / 3
    out[:, base + 1] = np.log1p(np.sqrt(np.maximum(0, spread))) / 3
    out[:, base + 2] = np.bincount(of_word, same, n) / count
    out[:, base + 3] = np.bincount(of_word[order], again, n) / count
    out[:, base + 4] = count / PASSAGE_WORDS
    out[:, base + 5] = np.bincount(of_word, lengths > 20, n) / count
    slots = (hashes >> np.uint64(58)).astype(np.int64)
    out[:, base + 6:] = np.sqrt(np.bincount(of_word * HASHED + slots, minlength=n * HASHED).reshape(n, -1)
                                / count[:, None])
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionClassifier:
    """Passage encoder, gated attention and logistic output, as plain matrices."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (passages - self.centre) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_b"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        logit = (look * gate) @ w["attend"]
        first, sizes = bounds[:-1], np.diff(bounds)
        e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        bag = np.add.reduceat(a[:, None] * h, first)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "bag": bag,
                "score": _sigmoid(bag @ w["out"] + w["out_b"])}

    @classmethod
    def constant(cls, share: float) -> AttentionClassifier:
        """A model that gives every text the score ``share``."""
        share = min(max(share, 1e-6), 1 - 1e-6)
        one = np.zeros((1, 1), np.float32)
        return cls(np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), {
            "encode": np.zeros((WIDTH, 1), np.float32), "encode_b": one[0], "look": one, "gate": one, "attend": one[0],
            "out": one[0], "out_b": np.float32(np.log(share / (1 - share)))})

    @classmethod
    def fit(cls, passages: np.ndarray, bounds: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 30,
            batch: int = 128, rate: float = 0.004, decay: float = 1e-4, seed: int = 5) -> AttentionClassifier:
        """Minimise the log-loss of the document labels with Adam."""
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        model = cls(passages.mean(axis=0), passages.std(axis=0) + 0.02, {
            "encode": start(passages.shape[1], hidden), "encode_b": np.zeros(hidden, np.float32),
            "look": start(hidden, hidden), "gate": start(hidden, hidden), "attend": start(hidden),
            "out": start(hidden), "out_b": np.zeros((), np.float32),
        })
        w = model.weights
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                docs = order[i: i + batch]
                sizes = np.diff(bounds)[docs]
                part = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.arange(part[-1]) + np.repeat(bounds[docs] - part[:-1], sizes)
                f = model.forward(passages[rows], part)
                d_out = (f["score"] - labels[docs]) / len(docs)
                d_bag = np.repeat(d_out[:, None] * w["out"], sizes, axis=0)
                d_a = (d_bag * f["h"]).sum(axis=1)
                inner = np.repeat(np.add.reduceat(f["a"] * d_a, part[:-1]), sizes)
                d_logit = f["a"] * (d_a - inner)
                d_both = d_logit[:, None] * w["attend"]
                d_look = d_both * f["gate"] * (1 - f["look"] ** 2)
                d_gate = d_both * f["look"] * f["gate"] * (1 - f["gate"])
                d_h = (f["a"][:, None] * d_bag + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
                gradients = {
                    "encode": f["x"].T @ d_h, "encode_b": d_h.sum(axis=0), "look": f["h"].T @ d_look,
                    "gate": f["h"].T @ d_gate, "attend": (f["look"] * f["gate"]).T @ d_logit,
                    "out": f["bag"].T @ d_out, "out_b": d_out.sum(),
                }
                step += 1
                for k, g in gradients.items():
                    g = g + decay * w[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", most_documents: int = 4000) -> AttentionClassifier:
    """Fit the classifier on at most ``most_documents`` labelled texts for each label value.

    The bound keeps training on one machine; encoding the sample runs on the
    executors.  Labels without a text and texts without a label are ignored.
    If the texts left don't have both labels there is nothing to tell apart, and
    the model gives every text the share of label 1 among them (0.5 without any).
    """
    prepare(docs.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    chosen = bounded_sample(known, "label", most_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            passages, bounds = encode_passages(batch.column("text"))
            rows = [passages[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label"),
                                              pa.array(rows, pa.binary())], ["doc_id", "label", "passages"])

    rows = sample.mapInArrow(encode, "doc_id string, label int, passages binary").toPandas()
    if rows["label"].nunique() < 2:
        return AttentionClassifier.constant(rows["label"].mean() if len(rows) else 0.5)
    rows = rows.sort_values(["doc_id", "passages"])
    bags = [np.frombuffer(p, np.float32).reshape(-1, WIDTH) for p in rows["passages"]]
    return AttentionClassifier.fit(np.concatenate(bags), np.cumsum([0, *map(len, bags)]),
                                   rows["label"].to_numpy(np.float32))


def score_texts(docs: DataFrame, model: AttentionClassifier) -> DataFrame:
    """doc_id, score and top_passage (the number of the passage with most attention) for every row.

    The score is the estimated probability of label 1.  NULL and empty texts
    are one passage without words and are scored like any other.  Equal texts
    get equal scores.  Other columns of ``docs`` are ignored.
    """
    prepare(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            if not batch.num_rows:
                continue
            passages, bounds = encode_passages(batch.column("text"))
            f = model.forward(passages, bounds)
            highest = f["a"] == np.repeat(np.maximum.reduceat(f["a"], bounds[:-1]), np.diff(bounds))
            place = np.flatnonzero(highest)
            top = place[np.searchsorted(place, bounds[:-1])] - bounds[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(f["score"].astype(float)), pa.array(top.astype(np.int32))],
                ["doc_id", "score", "top_passage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, top_passage int")


def document_scores(spark: SparkSession, tables_dir: str, accept: float = 0.3) -> DataFrame:
    """Quality score and prediction of every document, learnt from four of five folds."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = learn(docs, labels.where(fold("doc_id", 5) != 0))
    return score_texts(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= accept).cast("int").alias("predicted"), "top_passage")
