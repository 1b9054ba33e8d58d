"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are told apart only as far as ``depth`` bytes, which is all that a
search for repeats of that length needs.
"""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes agree from ``a[i]`` and ``b[i]`` on, up to ``limit`` or the end of the text."""
    n = len(words) - 1
    most = np.minimum(n - np.maximum(a, b), limit)
    out = np.zeros(len(a), np.int64)
    left = np.flatnonzero(most > 0)
    at = 0
    while len(left):
        apart = words[a[left] + at] ^ words[b[left] + at]
        lowest = apart & (~apart + np.uint64(1))
        same = np.where(apart == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        out[left] = at + same
        at += 8
        left = left[(same == 8) & (most[left] > at)]
    return np.minimum(out, most)


def rank_names(names: np.ndarray, reach: int, span: int = 1) -> np.ndarray:
    """Order of the suffixes of ``names``: each level names pairs, so it tells apart twice as many names."""
    kinds, rank = np.unique(names, return_inverse=True)
    if len(kinds) == len(names) or span >= reach:
        return np.argsort(rank, kind="stable")
    after = np.zeros(len(rank), np.int64)
    after[:-span] = rank[span:] + 1
    return rank_names(rank * (len(kinds) + 1) + after, reach, 2 * span)


def induce(data: np.ndarray, rising: np.ndarray, sorted_minima: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order of the leftmost-smaller ones.

    A suffix's place follows from that of the suffix one byte shorter.  Buckets
    (by first byte) are passed upwards for falling suffixes, then downwards for
    rising ones, a whole stretch at a time.
    """
    n = len(data)
    sizes = np.bincount(data, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    out = np.full(n, -1, np.int64)
    first = data[sorted_minima]
    counts = np.bincount(first, minlength=256)
    minima = np.split(sorted_minima[np.argsort(first, kind="stable")], np.cumsum(counts)[:-1])

    def put(found: np.ndarray, at: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets, from the front (step 1) or the back (-1)."""
        byte = data[found]
        order = np.argsort(byte, kind="stable")
        byte = byte[order]
        many = np.bincount(byte, minlength=256)
        inside = np.arange(len(byte)) - (np.cumsum(many) - many)[byte]
        out[at[byte] + step * inside] = found[order]
        at += step * many

    def before(suffixes: np.ndarray, rises: bool) -> np.ndarray:
        longer = suffixes[suffixes > 0] - 1
        return longer[rising[longer] == rises]

    heads = starts.copy()
    put(np.array([n - 1]), heads, 1)
    for byte in np.flatnonzero(sizes):
        done = starts[byte]
        while done < heads[byte]:
            part = out[done : heads[byte]]
            done = heads[byte]
            put(before(part, False), heads, 1)
        if len(minima[byte]):
            put(before(minima[byte], False), heads, 1)
    tails = ends - 1
    for byte in np.flatnonzero(sizes)[::-1]:
        done = ends[byte] - 1
        while done > tails[byte]:
            part = out[tails[byte] + 1 : done + 1][::-1]
            done = tails[byte]
            put(before(part, True), tails, -1)
        put(before(out[starts[byte] : heads[byte]][::-1], True), tails, -1)
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``data`` (bytes) in order of their first ``depth`` bytes."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    # A suffix rises if it is smaller than the next one: the next different byte decides.
    change = np.append(data[1:] != data[:-1], True)
    next_change = np.flatnonzero(change)[np.cumsum(change) - change]
    following = np.append(data[1:], 0).astype(np.int16)
    following[-1] = -1
    rising = following[next_change] > data[next_change]
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(minima) < 2:
        return induce(data, rising, minima)
    rough = induce(data, rising, minima)
    is_minimum = np.zeros(n, bool)
    is_minimum[minima] = True
    order = rough[is_minimum[rough]]
    # Neighbours in rough order are equal if they agree up to their next minimum.
    lengths = np.zeros(n, np.int64)
    lengths[minima] = np.diff(np.append(minima, n - 1)) + 1
    a, b = order[:-1], order[1:]
    same = lengths[a] == lengths[b]
    pairs = np.flatnonzero(same)
    need = lengths[a[pairs]]
    same[pairs] = common_prefix(words_at(data), a[pairs], b[pairs], int(need.max(initial=1))) >= need
    names = np.zeros(n, np.int64)
    names[order] = np.concatenate(([0], np.cumsum(~same)))
    return induce(data, rising, minima[rank_names(names[minima], depth)])


def neighbours_agree(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in ``order``, whether its first ``depth`` bytes are those of the one before it.

    Common prefixes are computed in text order: while the neighbour also moves on
    by one byte, the prefix just gets one byte shorter.  Fresh counts are made where
    it does not, and at every 512th place, so that counts can stop early.
    """
    n = len(data)
    neighbour = np.full(n, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (neighbour[1:] != neighbour[:-1] + 1) | (data[:-1] != data[neighbour[:-1]])
    fresh[::512] = True
    fresh[neighbour < 0] = True
    places = np.flatnonzero(fresh)
    lengths = np.zeros(n, np.int64)
    known = places[neighbour[places] >= 0]
    lengths[known] = common_prefix(words_at(data), known, neighbour[known], 512 + depth)
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return (lengths[last] - (np.arange(n) - last) >= depth)[order]
