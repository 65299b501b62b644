"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time (one text may be longer).
CHUNK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWERED = np.arange(256)
LOWERED[65:91] += 32
BYTE_VALUES = mix((LOWERED.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 2**64)


def powers(of: int, n: int) -> np.ndarray:
    found = np.full(n, of, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of its text and a hash for each word; ``ends`` closes each text in ``data``."""
    inside = ~SPACES[data]
    first = np.zeros(len(data) + 1, bool)
    first[ends] = first[0] = True
    before = np.append(False, inside[:-1])
    after = np.append(inside[1:], False)
    start = np.flatnonzero(inside & (~before | first[:-1]))
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)),
                                             dtype=np.uint64))
    hashes = (sums[end] - sums[start]) * powers(BASE_INVERSE, len(data))[start]
    return np.searchsorted(ends, start, side="right"), mix(hashes)


def distinct_shingles(data: np.ndarray, ends: np.ndarray, size: int) -> tuple:
    """(text number, hash) of the distinct shingles of each text, in that order."""
    text, words = word_hashes(data, ends)
    n = len(words)
    total = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    for k in range(min(size, n)):
        same = text[k:] == text[:n - k]
        total[:n - k] += np.where(same, words[k:], 0) * np.uint64(2 * k * 0x9E3779B9 + 0x85EBCA6B)
        if k == size - 1:
            whole[:n - k] = same
    opens = np.append(True, text[1:] != text[:-1])[:n]
    kept = whole | opens  # a text with fewer words is one shingle
    text, hashes = text[kept], mix(total[kept])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def chunks(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, text number, shingle hash) for one part of the texts after the other."""
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        text, hashes = distinct_shingles(data[at[first]:at[last]], at[first + 1:last + 1] - at[first],
                                         size)
        yield last - first, text, hashes
        first = last


def set_hashes(n: int, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's whole set of shingles, and its size."""
    sizes = np.bincount(text, minlength=n)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)),
                                             dtype=np.uint64))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), sizes
