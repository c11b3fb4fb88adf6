"""Hashes of words and of word sequences for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i < n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit of them changes half of the bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, in order, and the bounds of each
    text among them (one more than there are texts).

    Words stand between ASCII white space; A-Z count as a-z.  Null: no words."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    low = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * _powers_of(_STEP, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def rolled_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of each sequence of ``words`` neighbouring word hashes."""
    factors = _powers_of(_STEP, words + 1)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled += hashes[i : i + len(rolled)] * factors[i + 1]
    return mixed(rolled)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its sequences of ``words``
    words.  A shorter text counts as one sequence; one without words has none."""
    hashes, bounds = word_hashes(texts)
    factors = _powers_of(_STEP, words + 1)
    rolled = rolled_hashes(hashes, words)
    found = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            found.append(np.unique(rolled[start : end - words + 1]))
        else:
            whole = (hashes[start:end] * factors[1 : end - start + 1]).sum(dtype=np.uint64, keepdims=True)
            found.append(mixed(whole + np.uint64(end - start)) if end > start else whole[:0])
    return found
