"""Token counts under a unigram model, with one dynamic programme for all words of a batch.

A text's pre-tokens are its words with the space before them.  The distinct
ones form a trie.  The best segmentation of a prefix only depends on the
prefix, so its forward score is computed once per trie node, for all words
that share it, one depth after another.  A word's count is stored at the node
where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.flat import chunks, distinct_slices, mix
from postflow.llm.pieces import SPACE, default_model, lone_controls, piece_segments
from postflow.llm.session import prepare, table

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = np.uint64(64 - 22)
#: How much worse an unknown character scores than the rarest piece.
UNKNOWN_PENALTY = 10.0


@dataclass
class UnigramPieces:
    """Hashes of the pieces' bytes, sorted, with their log-probabilities."""

    hashes: np.ndarray
    scores: np.ndarray
    maybe: np.ndarray  # by the first bits of a hash: whether any piece has them
    longest: int
    unknown: float
    lone: np.ndarray  # control characters that only stand alone

    @classmethod
    def of(cls, pieces: dict[str, float]) -> UnigramPieces:
        raw = [p.replace(SPACE, " ").encode() for p in pieces]
        hashes = np.array([_hash(r) for r in raw], np.uint64)
        order = np.argsort(hashes)
        maybe = np.zeros(1 << 22, bool)
        maybe[mix(hashes) >> _FILTER_BITS] = True
        scores = np.array(list(pieces.values()))
        return cls(hashes[order], scores[order], maybe, max(map(len, raw)), scores.min() - UNKNOWN_PENALTY,
                   lone_controls(pieces))

    @classmethod
    def load(cls, model_file: str) -> UnigramPieces:
        """The pieces of a vocabulary in order of frequency, with probabilities by Zipf's law.

        The vocabulary has ranks but no probabilities; a piece of rank r gets a
        log-probability of -ln(r + 1) - ln(H), H being the harmonic sum.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        # Single characters come last in such files, whatever their frequency; they rank after the merges.
        harmonic = np.log(sum(1 / (r + 1) for r in range(len(ids))))
        return cls.of({model.id_to_piece(i): -np.log(r + 1) - harmonic for r, i in enumerate(ids)})

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, as indices, and their scores."""
        some = np.flatnonzero(self.maybe[mix(hashes) >> _FILTER_BITS])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes[some]
        return some[found], self.scores[at[found]]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens in the best segmentation of each word; of equal ones, the one with fewer tokens."""
        counts = np.zeros(len(starts), np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = starts[order], lengths[order]
        node = np.zeros(len(order), np.int64)  # of each word, at the current depth
        # By depth: parents, hash of the prefix, best score and its number of tokens, and
        # how many bytes back the current character starts.
        levels = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
        char_size = np.zeros(1, np.int64)
        power = np.ones(self.longest + 1, np.uint64)
        power[1:] = np.full(self.longest, _BASE).cumprod(dtype=np.uint64)
        for depth in range(1, int(sizes.max(initial=0)) + 1):
            active = int(np.searchsorted(-sizes, -depth, "right"))
            byte = data[starts[:active] + depth - 1]
            keys, node = np.unique(node[:active] << 8 | byte, return_inverse=True)
            parent, byte = keys >> 8, (keys & 255).astype(np.uint64)
            prefix = levels[-1][1][parent] * _BASE + byte + np.uint64(1)
            inner = (byte & np.uint64(0xC0)) == 0x80
            char_size = np.where(inner, char_size[parent] + 1, 1)
            best, tokens = np.full(len(keys), -np.inf), np.zeros(len(keys), np.int64)
            ancestor = parent
            single = np.zeros(len(keys), bool)
            for back in range(1, min(depth, self.longest) + 1):
                _, before, score, n = levels[-back]
                at, piece = self.find(prefix - before[ancestor] * power[back])
                single[at] |= char_size[at] == back
                self._improve(best, tokens, at, score[ancestor[at]] + piece, n[ancestor[at]] + 1)
                if back <= 4:
                    # An unknown character costs a token for each of its bytes.  Until its
                    # last byte this is provisional: no piece starts inside a character.
                    at = np.flatnonzero((char_size == back) & ~single)
                    self._improve(best, tokens, at, score[ancestor[at]] + self.unknown, n[ancestor[at]] + back)
                if back < depth:
                    ancestor = levels[-back][0][ancestor]
            levels = [*levels[-self.longest + 1:], (parent, prefix, best, tokens)]
            over = int(np.searchsorted(-sizes, -depth, "left"))
            counts[order[over:active]] = tokens[node[over:active]]
        return counts

    @staticmethod
    def _improve(best: np.ndarray, tokens: np.ndarray, at: np.ndarray, score: np.ndarray, n: np.ndarray) -> None:
        better = (score > best[at] + 1e-9) | ((score > best[at] - 1e-9) & (n < tokens[at]))
        best[at[better]], tokens[at[better]] = score[better], n[better]


def _hash(raw: bytes) -> int:
    h = 0
    for b in raw:
        h = (h * int(_BASE) + b + 1) & (2**64 - 1)
    return h


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pretokens and n_tokens for every row.

    NULL and empty texts have no tokens.  Repeated rows give repeated rows, and
    other columns of ``docs`` are ignored.
    """
    prepare(docs.sparkSession)
    pieces = UnigramPieces.load(model_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 2 << 20):
            data, offsets, starts = piece_segments(batch.column("text"), pieces.lone)
            ends = np.append(starts, len(data))[1:]
            first, which = distinct_slices(data, starts, ends)
            counts = pieces.count(data, starts[first], (ends - starts)[first])[which]
            bounds = np.searchsorted(starts, offsets)
            sums = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds]))],
                ["doc_id", "n_pretokens", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_pretokens long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of every document."""
    return count_tokens(table(spark, tables_dir, "documents"), default_model())
