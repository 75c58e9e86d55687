"""Fast encoding of many texts by a tokenizer that works word by word.

Natural text repeats its words, so each worker process encodes a distinct
word once and then only looks it up: words are hashed a batch at a time
(see `hashing`), found in a numpy hash table, and their ids gathered from one
array. Only words not met before go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from quayside.llm.hashing import hash_spans

#: Distinct words a worker process remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_200_000
_SLOTS = 1 << 22


class HashIndex:
    """Maps 64-bit hashes to consecutive numbers; open addressing in numpy."""

    def __init__(self) -> None:
        self._keys, self._codes, self.size = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32), 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or the empty one where it belongs."""
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        key = self._keys[slot]
        off = np.flatnonzero((key != hashes) & (key != 0))
        while len(off):
            slot[off] = (slot[off] + 1) & (_SLOTS - 1)
            key = self._keys[slot[off]]
            off = off[(key != hashes[off]) & (key != 0)]
        return slot

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, or -1."""
        slot = self._slots(hashes)
        return np.where(self._keys[slot] == hashes, self._codes[slot], -1)

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct new hashes in their order."""
        codes = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        while len(hashes):
            slot = self._slots(hashes)
            self._keys[slot] = hashes  # of several that want a slot, one gets it
            won = self._keys[slot] == hashes
            self._codes[slot[won]] = codes[won]
            hashes, codes = hashes[~won], codes[~won]


class WordEncoder:
    """Encodes texts by a tokenizer that never joins characters across the
    spans of `hashing.hash_spans`. Without `spaces`, it must ignore white
    space and the case of A-Z."""

    def __init__(self, encode: Callable[[str], list[int]], spaces: bool = False, remembered: int = REMEMBERED_WORDS):
        self._encode, self._spaces, self._remembered = encode, spaces, remembered
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex()
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0
        self._start = np.zeros(self._remembered + 1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        first = self._index.size
        self._index.add(hashes)
        ids, lengths = [], []
        for word in words:
            got = self._encode(word.decode("utf-8"))
            ids += got
            lengths.append(len(got))
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(max(end - len(self._ids), len(self._ids)), np.uint32)])
        self._ids[self._used : end] = ids
        self._start[first + 1 : first + 1 + len(words)] = self._used + np.cumsum(lengths)
        self._used = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and boundaries: text i has
        ids[bounds[i]:bounds[i + 1]]. A null text has none."""
        spans, data = hash_spans(texts, self._spaces)
        code = self._index.find(spans.hashes)
        if (code < 0).any():
            new, at = np.unique(spans.hashes[code < 0], return_index=True)
            if self._index.size + len(new) > self._remembered:
                self._forget()
                new, at = np.unique(spans.hashes, return_index=True)
                if len(new) > self._remembered:
                    self._start = np.zeros(len(new) + 1, np.int64)
            else:
                at = np.flatnonzero(code < 0)[at]
            raw = data.tobytes()
            self._learn(new, [raw[a:b] for a, b in zip(spans.begin[at].tolist(), spans.end[at].tolist(), strict=True)])
            code = self._index.find(spans.hashes)
        start = self._start[code]
        length = self._start[code + 1] - start
        end = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(start - end[:-1], length)
        at += np.arange(end[-1])
        return self._ids[at], end[spans.first]


def tokenizer_path(folder: str | None, name: str) -> str:
    """A vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the others follow from
    code point 256 in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@cache
def word_bpe(path: str) -> WordEncoder:
    """Encoder for a tokenizers file with word ends, lower-casing and white
    space dropped. Special tokens' strings in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, byte_letters()

    def encode(word: str) -> list[int]:
        if word.isalpha() and max(word) <= "ÿ":
            # One pre-token of composed letters: only the merges are left to do.
            return [t.id for t in model.tokenize(word.lower().encode().decode("latin-1").translate(letters))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordEncoder(encode)
