"""Words and word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def word_hashes(text: str, drop: bytes = b"") -> np.ndarray:
    """One hash per word: A-Z in lower case, ASCII white space between words, the bytes in ``drop`` removed."""
    words = text.encode().lower().translate(None, drop).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash for every ``size`` consecutive words; a shorter text is one shingle of all its words."""
    length = min(size, len(words))
    if not length:
        return np.empty(0, np.uint64)
    n = len(words) - length + 1
    rolled = np.full(n, length, np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    return rolled ^ (rolled >> np.uint64(32))
