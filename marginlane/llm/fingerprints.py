"""Fingerprints of runs of symbols, where a symbol is a byte or a word.

The fingerprint of a run is a polynomial over its symbols modulo 2**64, taken
from running sums, so that any run of a text costs the same.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n, kept for the next call."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][: n + 1]


class Runs:
    """Fingerprints of the runs [first, last) of one sequence of symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, n)[:n], out=self.sums[1:])
        self.back = powers(INVERSE, n)

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.back[first])


def byte_symbols(text: bytes) -> np.ndarray:
    return BYTE[np.frombuffer(text, np.uint8)]


def word_symbols(text: bytes) -> np.ndarray:
    """One fingerprint per word; long texts are taken piece by piece, cut at blanks."""
    out, at = [], 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            codes = np.frombuffer(text, np.uint8, offset=end)
            blank = np.flatnonzero((codes == 32) | ((codes >= 9) & (codes <= 13)))
            end = end + int(blank[0]) if len(blank) else len(text)
        codes = np.frombuffer(text[at:end], np.uint8)
        blank = np.ones(len(codes) + 2, bool)
        blank[1:-1] = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        out.append(Runs(BYTE[codes])(edges[::2], edges[1::2]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values
