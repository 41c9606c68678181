"""Words of UTF-8 texts as 64-bit hashes, for use inside Spark tasks.

Two rules for words are in use.  ``ALNUM`` takes runs of ASCII letters, digits
and any non-ASCII character; ``SPACED`` takes everything between ASCII white
space.  Both lower-case A-Z only, so they work on the encoded bytes: in UTF-8
every non-ASCII character consists of bytes above 0x7F.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACED = _LOWER
ALNUM = bytes(c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in _LOWER)

SHINGLE = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split(text: str | None, rule: bytes) -> list[bytes]:
    """The words of one text; none for null."""
    return text.encode("utf-8", "replace").translate(rule).split() if text else []


def hashed(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    if not words:
        return np.zeros(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; the whole text is one run
    when it has fewer words, and an empty text has none."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(width, n)
    out = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _MULTIPLIER + hashes[i:n - width + 1 + i]
    return mixed(out)


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """The distinct word shingles of one text, sorted."""
    return np.unique(runs(hashed(split(text, SPACED)), width))


def portions(texts: pd.Series, size: int = 4_000_000) -> Iterator[slice]:
    """Slices of consecutive rows holding about ``size`` characters each (one row at
    least), so that what a task builds from them stays small."""
    total = texts.str.len().fillna(0).to_numpy(np.int64).cumsum()
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield slice(start, stop)
        start = stop
