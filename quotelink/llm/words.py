"""Words of many texts as 64-bit hashes, computed on flat byte arrays.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
BYTE_HASH = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
BYTE_HASH[65:91] = BYTE_HASH[97:123]
POWER = 0x2545F4914F6CDD1D


def scrambled(h: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes (a bijection)."""
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def word_hashes(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that lie one after another, and how many each text has."""
    inside = ~SPACES[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = np.cumsum(sizes) - sizes
    edge = begins[sizes > 0]
    first[edge] = inside[edge]
    starts = np.flatnonzero(first)
    n_words = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
    if not len(starts):
        return np.zeros(0, np.uint64), n_words
    heads = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(heads, int(inside.sum())))
    powers = np.concatenate([[np.uint64(1)], np.full(lengths.max() - 1, POWER, np.uint64)]).cumprod(dtype=np.uint64)
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    return scrambled(np.add.reduceat(BYTE_HASH[text[inside]] * powers[place], heads)), n_words
