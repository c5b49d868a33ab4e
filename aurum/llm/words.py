"""Words of whole texts, found and hashed a block at a time with numpy.

A block is the UTF-8 text of many documents end to end.  Word hashes are
differences of one running polynomial sum modulo 2^64, so the cost per byte
is a few vector operations, however short the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _table(separator) -> bytes:
    """Byte map that lower-cases A-Z and turns separators into spaces."""
    lower = [c + 32 if 65 <= c <= 90 else c for c in range(256)]
    return bytes(32 if separator(c) else c for c in lower)


# Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = _table(lambda c: c == 32 or 9 <= c <= 13)
# Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
SYMBOLS = _table(lambda c: c < 128 and not (48 <= c <= 57 or 97 <= c <= 122))
# Words are runs of ASCII letters and all characters beyond ASCII.
LETTERS = _table(lambda c: c < 128 and not 97 <= c <= 122)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts end to end in UTF-8, and the offset of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = data.slice(int(at[0]), int(at[-1] - at[0])).to_pybytes() if data is not None else b""
    return raw, at - at[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes of text each; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(size, (size[a - 1] if a else 0) + limit, "right")))
        yield a, b
        a = b


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that each bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def running_sum(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors that give the hash of any slice; see ``slice_hash``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=total[1:])
    return total, _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)


def slice_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total, back = sums
    return mix((total[end] - total[start]) * back[start])


class Words:
    """The words of a few texts: where each starts and ends, and its 64-bit hash.

    ``first[d]`` is the number of words before document ``d``.
    """

    def __init__(self, texts: pa.Array, table: bytes, hashed: bool = True):
        raw, self.offsets = text_bytes(texts)
        self.raw = raw.translate(table)
        data = np.frombuffer(self.raw, np.uint8)
        inside = data != 32
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        now, before = np.append(inside, False), np.append(False, inside)
        self.start = np.flatnonzero(now & (~before | edge))
        self.end = np.flatnonzero(before & (~now | edge))
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        if hashed:
            self.hash = slice_hash(running_sum(data), self.start, self.end)

    def word(self, i: int) -> bytes:
        return self.raw[self.start[i] : self.end[i]]


def window_hashes(words: np.ndarray, size: int) -> list[np.ndarray]:
    """Hashes of all runs of 1, 2, ... ``size`` consecutive words, by where they start."""
    out, total, factor = [], words.copy(), np.uint64(1)
    for k in range(1, size + 1):
        if k > 1:
            factor = np.uint64(int(factor) * int(_STEP) % (1 << 64))
            total = total[:-1] + words[k - 1 :] * factor if len(total) else total
        out.append(mix(total + np.uint64(k)))
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``size``-word shingles of each text, and where each text's begin.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    count, runs = words.count, window_hashes(words.hash, size)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.append(0, np.cumsum(n))
    out = np.empty(at[-1], np.uint64)
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], count)
    full = place <= np.repeat(count - size, count)
    out[np.repeat(count >= size, n)] = runs[-1][full[: len(runs[-1])]]
    for k in range(1, size):
        short = np.flatnonzero(count == k)
        out[at[short]] = runs[k - 1][words.first[short]]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a > 1:
            out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[at[:-1][n > 0]] = True
    return out[new], np.append(0, np.cumsum(new))[at]


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of a stream that is sorted by ``keys``, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        cut = np.zeros(batch.num_rows, bool)
        for c in cols:
            cut[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(cut).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(c[a] for c in cols)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
