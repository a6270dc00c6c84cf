"""SentencePiece BPE encoding and decoding of whole batches with numpy.

All distinct words of a batch are encoded together.  Their symbols stand in
one flat array; each round finds the best-ranked pair of every word with a
segmented minimum, merges it wherever it occurs (leftmost first where
occurrences overlap), and compacts the array.  Words without a pair left drop
out.  The results equal the sentencepiece library's, id for id.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.flat import chunks, distinct_slices, gather_slices
from postflow.llm.session import prepare, table

SPACE = "▁"
NEVER = np.int32(2**31 - 1)


def lone_controls(pieces: Iterable[str]) -> np.ndarray:
    """By byte value: whether it is a control character that no longer piece contains."""
    inside = {c for p in pieces if len(p) > 1 for c in p}
    return np.array([b < 32 and chr(b) not in inside for b in range(256)])


def piece_segments(column: pa.Array, lone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as bytes with a leading space each (none if empty), their offsets, and where segments start.

    Segments start at a space after another character and around the control
    characters in ``lone``.  No piece reaches across such a place, so segments
    can be encoded one by one.
    """
    texts = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE, " ")
    large = pa.large_string()
    spaced = pc.binary_join_element_wise(pa.scalar(" ", large), texts, pa.scalar("", large))
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", large), spaced)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    start = lone[data]
    start[1:] |= start[:-1] | ((data[1:] == 32) & (data[:-1] != 32))
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return data, offsets, np.flatnonzero(start)


@dataclass
class PieceCodec:
    """The merge table and the pieces of a BPE model with byte fallback, as arrays that tasks receive."""

    begin: int
    end: int
    char_points: np.ndarray  # sorted code points that are pieces, and their ids
    char_ids: np.ndarray
    merge_keys: np.ndarray  # left id * 2**32 + right id, sorted
    merge_ranks: np.ndarray
    merged_ids: np.ndarray  # by rank
    repeats_safe: np.ndarray  # by rank: no later merge with the new piece comes before this one
    byte_ids: np.ndarray
    piece_bytes: np.ndarray
    piece_offsets: np.ndarray
    opens_with_space: np.ndarray
    lone: np.ndarray  # see lone_controls

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model has no byte fallback")
        pieces = {model.id_to_piece(i): i for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece has a space after another character")
        if not {c for p in pieces for c in p} <= pieces.keys():
            raise ValueError("a piece has a character that is no piece itself")
        long = sorted((p for p in pieces if len(p) > 1), key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        rows = sorted(
            (pieces[p[:k]] << 32 | pieces[p[k:]], rank)
            for rank, p in enumerate(long) for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces
        )
        keys, ranks = np.array(rows, np.int64).T
        merged = np.array([pieces[p] for p in long], np.int32)
        next_rank = np.full(len(ids), NEVER, np.int64)
        np.minimum.at(next_rank, keys >> 32, ranks)
        np.minimum.at(next_rank, keys & 0xFFFFFFFF, ranks)
        points = sorted((ord(p), i) for p, i in pieces.items() if len(p) == 1)
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        surface = [b""] * len(ids)
        for p, i in pieces.items():
            surface[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            surface[i] = bytes([b])
        surface[model.unk_id()] = " ⁇ ".encode()
        opens = np.zeros(len(ids), bool)
        opens[[i for p, i in pieces.items() if p[0] == SPACE]] = True
        return cls(
            model.bos_id(), model.eos_id(),
            np.array([c for c, _ in points]), np.array([i for _, i in points], np.int32),
            keys, ranks.astype(np.int32), merged, next_rank[merged] > np.arange(len(long)), byte_ids,
            np.frombuffer(b"".join(surface), np.uint8), np.cumsum([0, *map(len, surface)]), opens,
            lone_controls(pieces),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)

    def _merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all words; returns symbols and their words, in order."""
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), NEVER)[: len(symbols)]
        ranks[:-1][words[:-1] != words[1:]] = NEVER
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            sizes = np.diff(np.append(first, len(words)))
            best = np.minimum.reduceat(ranks, first)
            if (best == NEVER).any():
                over = np.repeat(best == NEVER, sizes)
                done.append((symbols[over], words[over]))
                symbols, words, ranks = symbols[~over], words[~over], ranks[~over]
                sizes, best = sizes[best != NEVER], best[best != NEVER]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            # Of hits in a row, which overlap, take every second one.  Where the
            # new piece could merge at once, take a word's first hit only.
            new_run = np.concatenate([[True], np.diff(hits) > 1])
            in_run = np.arange(len(hits)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            new_word = np.concatenate([[True], words[hits][1:] != words[hits][:-1]])
            hits = hits[new_word | (self.repeats_safe[ranks[hits]] & (in_run % 2 == 0))]
            symbols[hits] = self.merged_ids[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            ranks[hits] = ranks[hits + 1]
            at = hits - np.arange(len(hits))
            symbols, words, ranks = symbols[keep], words[keep], ranks[keep]
            for i in (at[(at + 1 < len(words))], at[at > 0] - 1):
                i = i[words[i] == words[i + 1]]
                ranks[i] = self._ranks(symbols[i], symbols[i + 1])
            last = at[(at + 1 == len(words))]
            ranks[last] = NEVER
            ranks[at[:-1][words[at[:-1]] != words[at[:-1] + 1]]] = NEVER
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word one after another, and the offsets of the words."""
        flat, offsets = gather_slices(data, starts, lengths)
        heads = (flat & 0xC0) != 0x80
        words = np.repeat(np.arange(len(starts)), lengths)[heads]
        points = np.frombuffer(flat.tobytes().decode("utf-8", "surrogatepass").replace(" ", SPACE)
                               .encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.char_points, points), len(self.char_points) - 1)
        unknown = self.char_points[at] != points
        # Unknown characters pass through the rounds as numbers that no merge has.
        places = np.flatnonzero(heads)
        symbols = np.where(unknown, len(self.piece_offsets) + places, self.char_ids[at]).astype(np.int64)
        symbols, words = self._merge(symbols, words)
        strange = symbols >= len(self.piece_offsets)
        if strange.any():
            place = symbols[strange] - len(self.piece_offsets)
            width = np.ones(len(symbols), np.int64)
            ends = np.append(places, len(flat))
            width[strange] = ends[np.searchsorted(places, place) + 1] - place
            spread = np.repeat(strange, width)
            symbols_out = np.repeat(symbols, width)
            raw, _ = gather_slices(flat, place, width[strange])
            symbols_out[spread] = self.byte_ids[raw]
            symbols, words = symbols_out, np.repeat(words, width)
        counts = np.bincount(words, minlength=len(starts))
        return symbols.astype(np.uint32), np.concatenate([[0], np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and the offsets of the texts."""
        data, offsets, starts = piece_segments(texts, self.lone)
        ends = np.append(starts, len(data))[1:]
        first, which = distinct_slices(data, starts, ends)
        ids, word_offsets = self.encode_words(data, starts[first], (ends - starts)[first])
        sizes = np.diff(word_offsets)[which]
        flat, at = gather_slices(ids, word_offsets[which], sizes)
        text_offsets = at[np.searchsorted(starts, offsets)] + 2 * np.arange(len(offsets))
        out = np.empty(len(flat) + 2 * len(texts), np.uint32)
        inside = np.ones(len(out), bool)
        inside[text_offsets[:-1]] = inside[text_offsets[1:] - 1] = False
        out[text_offsets[:-1]], out[text_offsets[1:] - 1] = self.begin, self.end
        out[inside] = flat
        return out, text_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of id sequences; bytes that are no UTF-8 become U+FFFD each."""
        lengths = np.diff(self.piece_offsets)[ids]
        data, at = gather_slices(self.piece_bytes, self.piece_offsets[ids], lengths)
        bounds = at[offsets]
        # The space that encoding put before a text goes.
        shown = np.flatnonzero(lengths)
        lead = np.searchsorted(shown, offsets[:-1])
        has = lead < len(shown)
        lead = shown[lead[has]]
        has[has] = (lead < offsets[1:][has]) & self.opens_with_space[ids[lead]]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][has]] = False
        bounds = bounds - np.concatenate([[0], np.cumsum(has)])
        data = data[keep]
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                      [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([_lenient(t.as_py()) for t in texts], pa.large_string())


def _lenient(raw: bytes) -> str:
    """UTF-8 with one U+FFFD for each byte that doesn't belong to a character."""
    out, rest = [], raw
    while True:
        try:
            return "".join(out) + rest.decode()
        except UnicodeDecodeError as e:
            out.append(rest[: e.start].decode() + "�")
            rest = rest[e.start + 1:]


#: Text that a task encodes at once; it takes about 65 bytes of memory for each.
PIECE_BYTES = 1 << 20


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """doc_id, n_tokens, token_ids and, if asked to ``decode``, decoded for every row.

    ``token_ids`` are little-endian unsigned 32-bit integers, begin and end id
    included; ``decoded`` is what they decode to.  NULL and empty texts have
    the begin and end id only and decode to an empty string.  Repeated rows
    give repeated rows, and other columns of ``docs`` are ignored.  The model
    file is read where the job is started, not by the tasks.
    """
    prepare(docs.sparkSession)
    codec = PieceCodec.load(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", PIECE_BYTES):
            ids, offsets = codec.encode(batch.column("text"))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            out = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(offsets)), "token_ids": packed}
            if decode:
                out["decoded"] = codec.decode(ids, offsets).cast(pa.string())
            yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, token_ids binary" + ", decoded string" * decode)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded text of every document."""
    encoded = encode_texts(table(spark, tables_dir, "documents"), default_model())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
