"""Word hashes of whole texts, computed for many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

ODD = 0x9E3779B97F4A7C15
#: Bytes hashed at once.
BLOCK = 1 << 17
#: ASCII white space, other ASCII signs that are no letters or digits, and all else.
GAP, SIGN, WORD = range(3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, the byte with A-Z lower-cased, and the byte's class."""
    numbers = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    kinds = [GAP if bytes([b]).isspace() else WORD if b > 127 or bytes([b]).isalnum() else SIGN for b in range(256)]
    return numbers, lower, np.array(kinds, np.uint8)


@cache
def powers(base: int) -> np.ndarray:
    """The first ``BLOCK`` powers of ``base``, modulo 2**64."""
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each run; equal bytes have equal hashes.

    Starts and ends both ascend.  A prefix sum of weighted bytes gives the sums of all runs
    of a block at once; each is then divided by the weight of the run's first
    place, wherever that is.  Beside ``data``, only one block's numbers are held.
    """
    numbers, weights = tables()[0], powers(ODD)
    # Odd numbers have an inverse modulo 2**64.
    scale = powers(pow(ODD, -1, 1 << 64))
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + BLOCK, side="right"))
        if j > i:
            part = data[first : ends[j - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(numbers[part] * weights[: len(part)], out=total[1:])
            a, b = starts[i:j] - first, ends[i:j] - first
            out[i:j] = (total[b] - total[a]) * scale[np.minimum(a, BLOCK - 1)]
            i = j
        else:
            # A run longer than a block.
            factor = 1
            for at in range(first, ends[i], BLOCK):
                part = data[at : min(at + BLOCK, ends[i])]
                sum_ = int((numbers[part] * weights[: len(part)]).sum())
                out[i] = (int(out[i]) + sum_ * factor) % (1 << 64)
                factor = factor * pow(ODD, BLOCK, 1 << 64) % (1 << 64)
            i += 1
    return mix(out + (ends - starts).astype(np.uint64))


def words(texts: list[str | bytes | None], fold: bool = True, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, index of the text of each).

    Words stand between ASCII white space.  ``fold`` lower-cases A-Z; with
    ``signs`` a run of ASCII punctuation is a word of its own.
    """
    raw = [t if isinstance(t, bytes) else (t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    _, lower, kinds = tables()
    kind = kinds[data]
    if not signs:
        kind = np.minimum(kind, 1)
    change = np.flatnonzero(np.diff(kind, prepend=GAP)).astype(np.int64)
    starts = change[kind[change] != GAP]
    stops = np.flatnonzero(np.diff(kind)) + 1
    ends = stops[kind[stops - 1] != GAP]
    limits = np.cumsum([len(r) + 1 for r in raw])
    return run_hashes(lower[data] if fold else data, starts, ends), np.searchsorted(limits, starts, side="right")
