"""Splitting UTF-8 text into words, on bytes.

All functions lower-case A-Z only and leave other letters as they are.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def alnum_text(text: bytes) -> bytes:
    """``text`` with every ASCII byte that is no letter or digit as a space; same length."""
    return text.translate(_ALNUM)


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters."""
    return text.translate(_LETTERS).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.lower().split()


def shingle_hashes(text: bytes, size: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``size`` spaced words, joined by single spaces.

    A text of fewer words, but not none, is one run.
    """
    words = spaced_words(text)
    if not words:
        return np.empty(0, "<u8")
    joined = b" ".join(words)
    n = max(1, len(words) - size + 1)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], spaces[:n - 1] + 1)).tolist()
    ends = np.concatenate((spaces[size - 1:], [len(joined)])).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[i:j], seed) for i, j in zip(starts, ends, strict=True)], "<u8")
