"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

The operators that need shingles work on Arrow batches inside Spark tasks. A
batch is read in runs of rows of a few megabytes, so memory stays bounded
whatever the batch holds; only a single longer text makes a longer run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 4_000_000
SPACES = b" \t\n\x0b\x0c\r"
_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Words(NamedTuple):
    """Hashes of all words of some rows; row i has words[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def byte_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of runs of rows: the first row, the bytes, and the rows' bounds in them."""
    texts = texts.cast(pa.large_string()).fill_null("") if len(texts) else texts
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, content[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def lower_ascii(content: np.ndarray) -> np.ndarray:
    return content + ((content >= 65) & (content <= 90)).astype(np.uint8) * np.uint8(32)


def word_starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin, given which bytes belong to words; no word spans two rows."""
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[heads] = inside[heads]
    return np.flatnonzero(start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_words(content: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hash each run of word bytes; `word_bytes` tells for each of the 256 bytes if it is one."""
    starts = word_starts(word_bytes[content], bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    codes = np.where(word_bytes, BYTE_CODES, np.uint64(0))
    sums = np.add.reduceat(codes[content] * _powers(BASE, len(content)), starts)
    hashes = mixed(sums * _powers(BASE_INVERSE, int(starts[-1]) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> Words:
    """Hashes of runs of `size` words; a row with fewer words has its whole sequence as one shingle."""
    hashes, bounds = words
    counts = np.diff(bounds)
    n = len(hashes) - size + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for k in range(size):
        joined += hashes[k : k + len(joined)] * FACTORS[k]
    own = np.maximum(counts - size + 1, 0)
    keep = np.zeros(len(hashes) + 1, np.int32)
    keep[bounds[:-1][own > 0]] += 1
    keep[(bounds[:-1] + own)[own > 0]] -= 1
    joined = joined[np.cumsum(keep)[: len(joined)] > 0]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [
            (hashes[bounds[i] : bounds[i + 1]] * FACTORS[: counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i])
            for i in short
        ]
        at = np.concatenate([[0], np.cumsum(own)])[short]
        joined = np.insert(joined, at, whole)
        own[short] = 1
    return Words(mixed(joined), np.concatenate([[0], np.cumsum(own)]))


def byte_set(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


NOT_SPACE = ~byte_set(SPACES)
# Digits, letters and all bytes of non-ASCII characters.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
