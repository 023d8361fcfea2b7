"""Word shingles of a text as 64-bit codes, computed with array operations."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_BASE = 0x9E3779B97F4A7C15
#: Random codes of the byte values; with the powers below they hash any part of a
#: text from two running sums.
BYTE_CODES = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64)

#: Powers of the (odd) base and of its inverse modulo 2**64, as far as needed so far.
_powers = {k: np.ones(1, np.uint64) for k in (1, -1)}


def powers(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (``sign`` 1) or of its inverse (-1)."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, 1 << 16), pow(_BASE, sign, 2 ** 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every bit of the codes over all of them."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    """A code for each word, between ASCII white space and in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(1, len(data)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(-1, len(data) + 1)[starts])


def shingle_codes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A code for each run of ``width`` words; one for the whole of a shorter text,
    none for a text without words."""
    words = word_codes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    codes = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        codes = codes * np.uint64(_BASE) + words[k:k + n]
    return mixed(codes)
