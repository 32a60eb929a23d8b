"""The binary Golay code of length 23, as a fuzzy hash for short bit strings.

Every 23-bit word lies within three bits of exactly one codeword, whose number is the word's
index. A word and its one-bit neighbours decode to at most six indices, and two words that
differ in at most two bits have one of these in common: the word between them is a neighbour,
or the word itself, on both sides.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which divides x^23 + 1.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper twelve bits, and the error pattern that belongs to each remainder."""
    upper = np.array([_remainder(x << CHECK_BITS) for x in range(1 << (LENGTH - CHECK_BITS))], np.int64)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return upper, errors


def index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the nearest codeword of each 23-bit word."""
    upper, errors = _tables()
    remainder = upper[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ errors[remainder]) >> CHECK_BITS


def near_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Indices of each word and its one-bit neighbours in the lowest `width` bits, repeats being -1."""
    flips = np.concatenate([[0], 1 << np.arange(width, dtype=np.int64)])
    found = np.sort(index(words[:, None] ^ flips[None, :]), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found
