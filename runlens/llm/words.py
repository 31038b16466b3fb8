"""Words of a text and 64-bit hashes of them, as numpy arrays.

A word is a run of characters other than space and the controls U+0009 to
U+000D.  ``bytes.split()`` cuts UTF-8 at exactly these.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0xD6E8FEB86659FD93


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@functools.lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    return _power_table(base, 1 << max(10, int(n).bit_length()))[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` words, by its first word."""
    n = words.size - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(words.size + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, words.size), out=sums[1:])
    return _mix((sums[size:] - sums[:n]) * _powers(pow(_BASE, -1, 1 << 64), n))


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of every ``span`` neighbours, in log(span) passes."""
    n, width = values.size - span + 1, 1
    if n <= 0:
        return values[:0]
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[span - width : span - width + n])
