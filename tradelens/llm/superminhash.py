"""Word shingles and SuperMinHash signatures of one text, in NumPy."""

from __future__ import annotations

import numpy as np

from tradelens.llm.cuckoo import mixed

_rng = np.random.default_rng(20170617)
LETTERS = _rng.integers(1, 2**63, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]  # A-Z count as a-z
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Powers:
    """Powers of an odd base modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 1 << 16), self.base)
            steps[0] = 1
            self.table = np.cumprod(steps, dtype=np.uint64)
        return self.table[:n]


POWERS, INVERSES = Powers(BASE), Powers(INVERSE)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are what white space separates."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = ~BLANK[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    values = np.where(inside, LETTERS[data] * POWERS.upto(len(data)), np.uint64(0))
    return mixed(np.add.reduceat(values, starts) * INVERSES.upto(len(data))[starts])


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, ascending.

    A text with fewer words is one shorter run; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    runs = max(1, len(words) - width + 1) if len(words) else 0
    total = np.zeros(runs, dtype=np.uint64)
    for place in range(min(width, len(words))):
        total += words[place:place + runs] * PLACES[place]
    return np.unique(mixed(total))


def superminhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature (Ertl, 2017) of a set of 64-bit hashes.

    Every element walks the slots in its own random order and offers its rank plus a
    fraction at each. Ranks are offered one at a time for all elements, so the walk
    stops as soon as every slot holds an offer: later ranks can't be smaller.
    """
    best = np.full(size, np.inf)
    if not len(elements):
        return best
    order = None
    row = np.arange(len(elements))
    for rank in range(size):
        draw = mixed(elements + np.uint64((2 * rank + 1) * BASE % 2**64))
        fraction = (draw >> np.uint64(32)).astype(np.float64) / 2**32
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            slot = first_pick = pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
                order[row, first_pick] = 0
                order[:, 0] = first_pick
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, rank]
            order[:, rank] = slot
        np.minimum.at(best, slot, rank + fraction)
        if best.max() < rank + 1:
            break
    return best


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit hash per band of the signature, the band's number included."""
    rows = signature.reshape(bands, -1).view(np.uint64)
    total = (mixed(rows) * PLACES[:rows.shape[1]]).sum(axis=1, dtype=np.uint64)
    return mixed(total + np.arange(bands, dtype=np.uint64) * np.uint64(BASE)).view(np.int64)
