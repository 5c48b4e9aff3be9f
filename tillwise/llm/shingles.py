"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors such that (sums[j] - sums[i]) * factors[i] hashes data[i:j]."""
    powers = np.full(len(data), ODD)
    factors = np.full(len(data) + 1, INVERSE)
    if len(data):
        powers[0] = 1
    factors[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * np.cumprod(powers), out=sums[1:])
    return sums, np.cumprod(factors)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = np.concatenate([[False], ~SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums, factors = rolling_sums(data)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return mixed((sums[ends] - sums[starts]) * factors[starts]), np.searchsorted(text_ends, starts, side="right")


def weighted_shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (text number, hash, times), ordered by text, then hash.

    A text with fewer than ``words`` words is one shingle; without words, none.
    """
    hashes, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    # Short texts are filled up with empty words, so that each has one full shingle.
    lacking = np.where((counts > 0) & (counts < words), words - counts, 0)
    if lacking.any():
        at = np.repeat(np.cumsum(counts), lacking)
        hashes, owner = np.insert(hashes, at, 0), np.insert(owner, at, np.repeat(np.arange(len(texts)), lacking))
    if len(hashes) < words:
        return owner[:0], hashes[:0], owner[:0]
    size = len(hashes) - words + 1
    joined = np.zeros(size, np.uint64)
    for k in range(words):
        joined = mixed(joined * ODD + hashes[k:k + size])
    whole = owner[:size] == owner[words - 1:]
    joined, owner = joined[whole], owner[:size][whole]
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])])[:len(joined)])
    return owner[first], joined[first], np.diff(np.append(first, len(joined)))
