"""Word hashes of many texts at once, computed on their joined UTF-8 bytes."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK = 1 << 18  # the tables and sums for a block fit the processor's cache
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words in text order: their 64-bit hash, the number of the text, first byte in the joined text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(BLOCK, _BASE), np.full(BLOCK, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@functools.cache
def _codes() -> np.ndarray:
    """A code for each byte; A-Z have those of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    first = int(offsets[texts.offset]) if len(texts) else 0
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[first:first + (int(ends[-1]) if len(texts) else 0)], ends


def hashed_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word (longest run without ``separators``) of texts without nulls, folding A-Z."""
    data, ends = joined_bytes(texts)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):  # a block of whole words at a time keeps the running sums small
        j = max(i + 1, int(np.searchsorted(stop, start[i] + BLOCK, side="right")))
        hashes[i:j] = _block(data, start[i:j], stop[i:j])
        i = j
    return Words(mixed(hashes), np.searchsorted(ends, start, side="right"), start)


def _block(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    low, high = int(start[0]), int(stop[-1])
    if high - low > BLOCK:  # one huge word
        total = np.zeros(1, np.uint64)
        for at in range(low, high, BLOCK):
            total = mixed(total + _block(data, np.array([at]), np.array([min(at + BLOCK, high)])))
        return total
    up, down = _powers()
    sums = np.zeros(high - low + 1, np.uint64)
    np.cumsum(_codes()[data[low:high]] * up[:high - low], out=sums[1:])
    return (sums[stop - low] - sums[start - low]) * down[start - low]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and their texts. A text with fewer words has one window."""
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64))
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        same = words.text[k:] == words.text[:n - k]
        total[:n - k] += np.where(same, words.hashes[k:] * factors[k], np.uint64(0))
    full = np.zeros(n, bool)
    if n >= size:
        full[:n - size + 1] = words.text[size - 1:] == words.text[:n - size + 1]
    first = np.ones(n, bool)
    first[1:] = words.text[1:] != words.text[:-1]
    kept = full | first
    return mixed(total[kept]), words.text[kept]
