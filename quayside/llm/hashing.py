"""Vectorised hashes of words and word windows for a batch of texts.

A word is a run of bytes other than space and tab to carriage return. All of
a batch's words are hashed at once with numpy: a running sum of
byte value times power of an odd base gives every word's polynomial hash by
one subtraction, and the same step over word hashes gives the hash of every
window of k consecutive words. Equal words and windows always hash alike;
different ones collide with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (bijective)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n, kept for the next batch."""
    kept = _POWERS.get(base)
    if kept is None or len(kept[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        kept = _POWERS[base] = (tables[0], tables[1])
    return kept


class Words:
    """Words of consecutive texts: `hashes` of all words in order, and text i
    holding words first[i] to first[i + 1]."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.hashes, self.first, self.begin, self.end = hashes, first, begin, end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of k words, with the index of its first word.
        Windows never reach from one text into the next."""
        n = len(self.hashes)
        if n < k:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        up, down = _powers(_WORD_BASE, n + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:n], dtype=np.uint64)])
        value = mix((total[k:] - total[:-k]) * down[: n - k + 1])
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        inside = np.flatnonzero(text[k - 1 :] == text[: n - k + 1])
        return value[inside], inside


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text begins and ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.empty(0, np.uint8)
    return data, offsets - low


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data > 8) & (data < 14))


def _hash(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray, fold: bool, spaces: bool = False) -> Words:
    """Hash each run of bytes between text edges, `cut`s and, unless `spaces`
    belong to the runs, white space; a cut at i parts bytes i - 1 and i."""
    letter = np.ones(len(data) + 2, bool)
    letter[1:-1] = spaces or ~_is_space(data)
    letter[0] = letter[-1] = False
    cut = cut.copy()
    cut[offsets] = True
    begin = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    end = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
    up, down = _powers(_BYTE_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold)[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end)


def hash_words(texts: pa.Array, fold: bool = False) -> Words:
    """Hash every word of an Arrow string array; a null text has no words.
    With `fold`, A-Z count as a-z. `begin` and `end` are byte positions of
    each word in the concatenated texts."""
    data, offsets = _joined(texts)
    return _hash(data, offsets, np.zeros(len(data) + 1, bool), fold)


@cache
def _kinds() -> np.ndarray:
    """1 for ASCII letters and digits, 2 for other visible ASCII, else 0."""
    kind = np.zeros(256, np.uint8)
    kind[33:127] = 2
    kind[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
    return kind


def hash_spans(texts: pa.Array, spaces: bool = False) -> tuple[Words, np.ndarray]:
    """Like `hash_words` with `fold`, but words are also parted between
    letters and punctuation, so that "word" and "word," share a span; also
    returns the concatenated bytes. Nothing is parted after an apostrophe.
    With `spaces`, case counts and white space belongs to the word after it,
    so that the spans cover the whole text."""
    data, offsets = _joined(texts)
    kind = _kinds()[data]
    known = kind.copy()
    # Accented Latin-1 letters: C3 and a second byte other than those of the two signs.
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    known[1:][accented] = 1
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (known[:-1] == 1) & (kind[1:] == 2)
    cut[1:-1] |= (kind[:-1] == 2) & (kind[1:] == 1) & (data[:-1] != 39)
    if spaces:
        cut[1:-1] |= (known[:-1] > 0) & _is_space(data[1:])
    return _hash(data, offsets, cut, fold=not spaces, spaces=spaces), data


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes, so
    that memory does not depend on how long texts are. One longer text forms
    a run of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
