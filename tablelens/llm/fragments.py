"""Shingle sets cut into fragments of the global shingle order.

The order is that of the shingles' 64-bit hashes, so a fragment is a range of hash values. Two
sets with Jaccard similarity of at least `threshold` differ in a bounded number of shingles. Cut
into more fragments than that, they hold at least one fragment in common whole. The digest of a
fragment is therefore a key under which similar sets meet, while sets that merely share some
passage hardly ever do.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache

import numpy as np

from tablelens.llm.words import mix, window_hashes, word_hashes

_U = np.uint64
#: Ratio of the largest to the smallest set size within one size class.
CLASS_WIDTH = 1.5
#: Fragments that give keys. Sets cut into no more than these always share a key if they are
#: similar. For larger sets, each of these fragments is equal with a chance of over a third, so
#: that a similar pair shares none of them with a chance below 1e-10.
KEYED = 64
#: Longs of the parity sketch.
SKETCH = 16


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words, A-Z read as a-z.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = word_hashes(data, lower_ascii=True)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(width, len(words))))


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set; different sets share one with a chance of 2^-64."""
    total = mix(shingles)[:, None].sum(axis=0, dtype=np.uint64) + _U(len(shingles))
    return int(mix(total).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips once: two sets differ in at least as many shingles as bits."""
    flips = np.bincount((shingles & _U(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def size_class(n: float) -> int:
    return int(math.log(n) / math.log(CLASS_WIDTH) + 1e-9)


@lru_cache(1024)
def fragment_count(level: int, threshold: Fraction) -> int:
    """One more than the shingles in which similar sets of this size class or the one below can differ."""
    largest = math.ceil(CLASS_WIDTH ** (level + 1))
    return math.floor((1 - threshold) / (1 + threshold) * 2 * largest) + 1


def _keys_at(shingles: np.ndarray, level: int, threshold: Fraction) -> np.ndarray:
    count = fragment_count(level, threshold)
    part = ((shingles >> _U(32)) * _U(count)) >> _U(32)
    in_keyed = shingles[:np.searchsorted(part, KEYED)]
    part = part[:len(in_keyed)]
    first = np.flatnonzero(np.diff(part, prepend=_U(KEYED)))
    if count <= KEYED and len(first) < count:
        # A fragment is empty, so the one that a partner shares could be. A prefix filter covers
        # these few sets: partners with an empty fragment use it too, and such prefixes meet.
        prefix = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        extra = mix(shingles[:prefix] ^ _U(level + 1))
    else:
        extra = shingles[:0]
    if not len(first):
        return extra
    digests = np.add.reduceat(mix(in_keyed), first)
    return np.concatenate([mix(digests + mix(part[first] + np.uint64((level + 1) << 32))), extra])


def candidate_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of which two sets with at least this similarity share one.

    A set is keyed in its own size class, and also in the next one if a similar set can reach it.
    """
    if not len(shingles):
        return shingles
    level = size_class(len(shingles))
    keys = _keys_at(shingles, level, threshold)
    if size_class(len(shingles) / float(threshold) + 1e-6) > level:
        keys = np.concatenate([keys, _keys_at(shingles, level + 1, threshold)])
    return keys
