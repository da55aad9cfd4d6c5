"""Words of a text as 64-bit hashes, computed with numpy over the UTF-8 bytes.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D. Two words get
the same hash when their bytes are equal; different words collide with a chance near 2^-64.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64; the table doubles when a longer word needs it."""
    global _powers
    while len(_powers) < n:
        step = _U(pow(_BASE, len(_powers), 1 << 64))
        _powers = np.concatenate([_powers, _powers * step])
    return _powers


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word of a text given as bytes."""
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~_SPACE[data]
    edge = np.diff(word)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, lower_ascii: bool = False) -> np.ndarray:
    """One hash per word, in text order; `lower_ascii` reads A-Z as a-z."""
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = data[~_SPACE[data]]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = (_BYTE_LOWER if lower_ascii else _BYTE)[letters] * _powers_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of `width` successive words; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _U(_BASE) + words[i:i + n]
    return mix(total)


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; a null text has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
