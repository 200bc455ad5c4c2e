"""Words of a text and hashes of word sequences, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Sequence hashes are 64-bit polynomials over the
words' own 64-bit hashes, so equal sequences always agree and different ones
agree with a chance of about 2^-60 per pair.
"""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C17
MASK = (1 << 64) - 1


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by doubling; empty when there are fewer words."""
    if length < 1:
        raise ValueError("length must be at least 1")
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return hashes
    half = length // 2
    part = sequence_hashes(hashes, half)
    whole = part[: len(part) - half] + np.uint64(pow(BASE, half, 1 << 64)) * part[half:]
    if length % 2:
        whole = whole[: len(hashes) - length + 1] + np.uint64(pow(BASE, length - 1, 1 << 64)) * hashes[length - 1:]
    return whole


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread, so that any bits of the result can serve as a hash."""
    out = values ^ (values >> np.uint64(31))
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))
