"""Texts as flat byte arrays, so that numpy handles all words of a batch at once.

A batch of texts becomes one ``uint8`` array in which a space follows every
text.  Words are maximal runs of bytes other than ASCII white space; no word
spans two texts.  UTF-8 never uses ASCII bytes inside longer characters, so
byte positions are safe word boundaries.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers are reused, and each would keep the most that any of its tasks
    has taken.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def per_group(function: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``function``, giving memory back after every group."""

    def run(rows: pa.Table) -> pa.Table:
        try:
            return function(rows)
        finally:
            give_back_memory()

    return run


def per_pair(function: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The same for functions of two groups."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        try:
            return function(left, right)
        finally:
            give_back_memory()

    return run


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``max_bytes``; a longer text stands alone."""
    give_back_memory()
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        start = 0
        ends = np.cumsum(sizes)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    give_back_memory()


def join_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, a space after each, and the n + 1 offsets of the texts; NULL counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    if len(joined) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset: joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; ``data`` must end with white space or be empty."""
    space = IS_SPACE[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        change = np.concatenate([[0], change])
    return change[0::2], change[1::2]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64; only the latest size is kept."""
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = tuple(
            np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _POWERS[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the hashes of any slices of ``data`` are derived from."""
    power, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return sums, inverse


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 running: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many slices, from one running sum.

    Equal slices have equal hashes everywhere, in any batch or process.
    """
    sums, inverse = running or running_sums(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def distinct_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of slices with different bytes, and which of them each slice equals.

    Hashes find the candidates; slices that share a hash are then compared
    byte by byte, so that colliding ones stay apart.
    """
    _, first, which = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends - starts
    wrong = np.flatnonzero(sizes != sizes[first][which])
    same_size = np.flatnonzero(sizes == sizes[first][which])
    mine, at = gather_slices(data, starts[same_size], sizes[same_size])
    other, _ = gather_slices(data, starts[first][which[same_size]], sizes[same_size])
    differ = np.searchsorted(at, np.flatnonzero(mine != other), "right") - 1
    extra: dict[bytes, int] = {}
    for i in [*wrong, *same_size[np.unique(differ)]]:
        which[i] = extra.setdefault(data[starts[i]: ends[i]].tobytes(), len(first))
        if which[i] == len(first):
            first = np.append(first, i)
    return first, which


def window_hashes(running: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """The ``slice_hashes`` of all slices of one size, in order."""
    sums, inverse = running
    h = sums[size:] - sums[:-size]
    h *= inverse[: len(h)]
    h += np.uint64(size)
    return mix(h)


def gather_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices' bytes one after another, and the start of each among them."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return data[index], offsets
