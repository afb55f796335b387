"""Words and word-sequence hashes of whole Arrow text columns, in numpy.

A word is a run of bytes outside space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are
found on the raw column buffer without decoding or a Python loop per word.

Hashes are polynomial sums modulo 2^64 over random 64-bit values per byte (or
per word), each finished by a bit mixer. Equal sequences always get equal
hashes, in every task and run; two different ones meet with a chance of about
2^-64 per pair, and two independent hashes together identify a sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)  # tab, LF, VT, FF, CR, space
SLICE_BYTES = 1 << 19  # bytes hashed at once; bounds the working memory
BATCH_BYTES = 4 << 20  # text of the documents handled together

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)


class Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (self._series(b, size) for b in (self.base, self.inverse))
        return self.up, self.down

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = {0: Powers(0xD6E8FEB86659FD93), 1: Powers(0xA0761D6478BD642F)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (in place on its own copy)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offsets in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_groups(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES):
    """Slices of a batch whose texts hold about ``most`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each row's offsets among the words."""
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = _IS_SPACE[data]
    before = np.ones(len(data) + 1, dtype=bool)
    before[1:] = space[:-1]
    before[offsets] = True  # a row's first byte follows no word
    starts = np.flatnonzero(before & ~space)
    after = space.copy()
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & ~space[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, whatever surrounds it."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        size = int(ends[to - 1] - base)
        up, down = _BYTE_POWERS.to(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.multiply(_BYTE_VALUES[data[base : base + size]], up[:size], out=sums[1:])
        np.cumsum(sums, out=sums)
        first, last = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((sums[last] - sums[first]) * down[first])
        at = to
    return out


def window_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; ``which`` picks the function."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    step = SLICE_BYTES
    for at in range(0, n, step):
        part = words[at : min(len(words), at + step + size - 1)]
        up, down = _WORD_POWERS[which].to(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.multiply(part, up[: len(part)], out=sums[1:])
        np.cumsum(sums, out=sums)
        m = len(part) - size + 1
        out[at : at + m] = mix((sums[size:] - sums[:m]) * down[:m])
    return out
