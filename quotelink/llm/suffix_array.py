"""Suffix array of an integer text by the difference-cover algorithm, in numpy.

The triples at positions that are no multiple of three are sorted and named; the
names form a shorter text whose suffixes are ranked by the same algorithm. Those
ranks order the remaining suffixes, and both lists are merged by counting.
"""

from __future__ import annotations

import numpy as np


def sorted_keys(parts: list[np.ndarray], bits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by several keys, and for each row in that order whether it differs from the one before."""
    new = np.ones(len(parts[0]), bool)
    if sum(bits) > 63:
        order = np.lexsort(parts[::-1])
        new[1:] = np.any([p[order][1:] != p[order][:-1] for p in parts], axis=0)
        return order, new
    key = packed(parts, bits)
    place = max(1, (len(key) - 1).bit_length())
    if sum(bits) + place <= 63:
        # Sorting plain numbers that end in their place is much faster than finding an order.
        found = np.sort(key << place | np.arange(len(key)))
        order, found = found & ((1 << place) - 1), found >> place
    else:
        order = np.argsort(key)
        found = key[order]
    new[1:] = found[1:] != found[:-1]
    return order, new


def packed(parts: list[np.ndarray], bits: list[int]) -> np.ndarray:
    key = parts[0]
    for part, width in zip(parts[1:], bits[1:]):
        key = key << width | part
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (integers above zero) in ascending order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    width = int(s.max()).bit_length()
    # If n leaves remainder one, the empty suffix at n keeps the two halves apart.
    end = n + (n % 3 == 1)
    n_first, n_second = len(range(1, end, 3)), len(range(2, n, 3))
    size = n_first + n_second
    triples = [np.concatenate([s[1 + k : end + k : 3], s[2 + k : n + k : 3]]) for k in range(3)]
    order, new = sorted_keys(triples, [width] * 3)
    names = np.empty(size, np.int64)
    names[order] = np.cumsum(new)
    if not new.all():
        order = suffix_array(names)
        names[order] = np.arange(1, size + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[1:end:3], rank[2:n:3] = names[:n_first], names[n_first:]

    places = size.bit_length()
    rest = sorted_keys([s[0:n:3], rank[1 : n + 1 : 3]], [width, places])[0]
    is_first = order < n_first
    ones, twos = order[is_first], order[~is_first] - n_first
    ranked = np.empty(size, np.int64)
    ranked[is_first], ranked[~is_first] = 3 * ones + 1, 3 * twos + 2
    ranked, ones = ranked[ranked < n], ones[3 * ones + 1 < n]
    before = count_before([s, rank], [width, places], rest, 1, ones, n)
    before += count_before([s, s, rank], [width, width, places], rest, 2, twos, n)
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    free = np.ones(n, bool)
    free[place] = False
    out[place], out[free] = 3 * rest, ranked
    return out


def count_before(arrays: list[np.ndarray], bits: list[int], rest: np.ndarray, remainder: int, others: np.ndarray, n: int) -> np.ndarray:
    """For each suffix of ``rest``, how many of ``others`` come before it.

    Both are sorted and given as thirds of positions, those of ``others`` with that
    ``remainder``. Suffixes are compared by the values of ``arrays`` at one position after another.
    """
    mine = [a[k : n + k : 3] for k, a in enumerate(arrays)]
    theirs = [a[remainder + k : n + k : 3] for k, a in enumerate(arrays)]
    if sum(bits) <= 63:
        return np.searchsorted(packed(theirs, bits)[others], packed(mine, bits)[rest])
    order = np.lexsort([np.concatenate([x[rest], y[others]]) for x, y in zip(mine, theirs)][::-1])
    is_other = order >= len(rest)
    return np.cumsum(is_other)[~is_other]
