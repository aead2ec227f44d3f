"""Hashes of words and word shingles, computed on whole Arrow string buffers at once.

Words are found and hashed with a handful of array operations per megabyte of text;
no Python string is made.  A word's hash is a polynomial of its bytes modulo 2**64,
taken from running sums, then mixed; a shingle's hash combines those of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once; their arrays take some fifty times as much.
_CHUNK = 1 << 17
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _CHUNK + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
#: A value for each byte, the same for A-Z and a-z.
_VALUES = mix((_FOLDED + np.uint64(1)) * np.uint64(_BASE))
#: Blanks between words: the space and the control characters from tab to carriage return.
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and document offsets of runs of documents, about ``_CHUNK`` bytes each; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _CHUNK, "right")) - 1)
        last = min(last, len(texts))
        yield raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def _word_hashes(data: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and where each document's words begin (one more entry than documents)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(docs), np.int64)
    up, down = _power_table(len(data) + 1)
    inside = ~_BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = docs[(docs > 0) & (docs < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    words = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return words, np.searchsorted(start, docs)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words.

    Words are separated by blanks and compared without ASCII case.  A text of fewer
    words, but not none, has its whole sequence as one shingle; a null or blank text
    has none.
    """
    pad = mix(np.arange(1, words + 1, dtype=np.uint64))
    for data, docs in _chunks(texts):
        hashes, at = _word_hashes(data, docs)
        length = np.diff(at)
        count = np.where(length > 0, np.maximum(length - words + 1, 1), 0)
        bounds = np.concatenate(([0], np.cumsum(count)))
        first = np.repeat(at[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
        stop = np.repeat(at[1:], count)
        total = np.zeros(bounds[-1], np.uint64)
        for j in range(words):
            place = first + j
            word = hashes[np.minimum(place, len(hashes) - 1)] if len(hashes) else total
            total = total * np.uint64(_BASE) + np.where(place < stop, word, pad[j])
        total = mix(total)
        for i in range(len(length)):
            yield np.unique(total[bounds[i] : bounds[i + 1]])
