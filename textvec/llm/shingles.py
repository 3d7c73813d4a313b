"""Word shingles and MinHash values.

Shingles are 64-bit hashes of runs of words; they are computed for many texts
at a time with NumPy inside Arrow batches.
"""

from __future__ import annotations

import numpy as np
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
#: Code points of scripts written without spaces (Thai to Burmese, Khmer, Chinese, Japanese), where each character counts as a word.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F), (0x20000, 0x3FFFF))


def hashed(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A to Z lower-cased."""
    return hashed((text or "").encode("utf-8", "surrogatepass").lower().split())


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; with fewer words, of all of them as one run."""
    run = min(size, len(words))
    if run == 0:
        return words
    total = np.full(len(words) - run + 1, run, dtype=np.uint64)
    for i in range(run):
        total = total * MIX + words[i : i + len(total)]
    return mixed(total)


def smallest_hashes(shingles: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash: for each text, beginning at ``starts`` in ``shingles``, the smallest
    value under each of ``hashes`` hash functions, mixed again, since the first bits of
    a smallest value are mostly 0. No text may be empty."""
    draw = np.random.default_rng(7).integers(1, 2**63, (hashes, 2), dtype=np.uint64)
    out = np.empty((len(starts), hashes), dtype=np.uint64)
    value, shifted = np.empty_like(shingles), np.empty_like(shingles)
    for i, (a, b) in enumerate(draw):
        np.multiply(shingles, a * np.uint64(2) + np.uint64(1), out=value)
        value += b
        np.right_shift(value, np.uint64(31), out=shifted)
        value ^= shifted
        value *= MIX
        out[:, i] = np.minimum.reduceat(value, starts)
    return mixed(out)
