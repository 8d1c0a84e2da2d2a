"""Parity sketches of shingle sets, and the blocks by which similar sets must meet.

Every shingle flips one bit of a long bit string chosen by its hash. Where two sets
differ by d shingles their bit strings differ in at most d places, so when the string is
cut into more than d blocks, some blocks are equal. A block is kept as the XOR of the
hashes of its shingles, which stands for its bits.

How far two sets of a given similarity can differ depends on their sizes, so blocks are
cut by size bands. A set takes part in its own band and in the next one up.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

# A random number for each byte, A-Z as a-z, and the base of the polynomial over them.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C17
# Bytes whose words are hashed at once; a longer word is taken whole.
PIECE_BYTES = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = (_powers(b, 2 * PIECE_BYTES) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text starts, and its hash with A-Z in lower case."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.end() if space else len(text)
        own = np.frombuffer(text, np.uint8, end - at, at)
        up, down = _UP, _DOWN
        if len(own) > len(up):
            up, down = (_powers(b, len(own)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        edges = np.flatnonzero(np.diff(_IS_SPACE[own], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_BYTES[own] * up[: len(own)], out=sums[1:])
        starts.append(first + at)
        hashes.append(_mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words."""
    n = len(words) - length + 1
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    return out


def shingle_sets(texts: Sequence[str | None], length: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has one run of them all; one without words, or null, has none.
    """
    raw = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    starts, words = word_hashes(b"\n".join(raw))
    last = np.searchsorted(starts, ends).tolist()
    runs = _runs(words, length) if len(words) >= length else words[:0]
    sets = []
    for first, end in zip([0, *last], last, strict=False):
        if end - first >= length:
            own = np.sort(runs[first : end - length + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(_runs(words[first:end], end - first) if end > first else words[:0])
    return sets


class Bands:
    """Size bands for a Jaccard similarity of at least ``share`` percent.

    Sets of sizes a <= b that similar have 100 a >= share b, and differ by at most
    (100 - share) / (100 + share) of a + b shingles.
    """

    def __init__(self, share: int):
        self.share = share
        self.tops = [1]  # largest size in each band

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            low = self.tops[-1] + 1
            self.tops.append(max(low, low * 100 // self.share))
        return int(np.searchsorted(self.tops, size))

    def differ(self, total: int) -> int:
        return total * (100 - self.share) // (100 + self.share)

    def blocks(self, band: int) -> int:
        """An eighth more than members of the band can differ by; see ``signatures``."""
        while band >= len(self.tops):
            self.of(self.tops[-1] + 1)
        most = self.differ(2 * self.tops[band])
        return most + most // 8 + 1


def signatures(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """A number for each block that the set has in its own band and the next.

    Blocks without shingles are alike in many unrelated sets. If more blocks must agree
    with any partner than the set has empty ones, a block with shingles is among them and
    the empty ones are left out. Of two similar sets one such set is enough; sets that
    cannot leave them out meet each other there.
    """
    size, own = len(shingles), bands.of(len(shingles))
    found = []
    for band in (own, own + 1):
        n = bands.blocks(band)
        block = ((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        parity = np.zeros(n, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        filled = block[starts]
        parity[filled] = np.bitwise_xor.reduceat(_mix(shingles), starts)
        named = _mix(parity + _mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 32)))
        largest = min(bands.tops[band], size * 100 // bands.share)
        agree = n - bands.differ(size + largest)
        found.append(named[filled] if agree > n - len(filled) else named)
    return np.concatenate(found)


def sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """The parity of 64 * ``words`` bits; it differs in no more places than the sets do."""
    bits = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.uint64)


def sketch_words(size: int) -> int:
    """Words of a sketch with a bit for each shingle, a power of two and 32 at least."""
    return max(32, 1 << (-(-size // 64) - 1).bit_length())


def folded(own: bytes, words: int) -> np.ndarray:
    """The shorter sketch of ``words`` words that a longer one of the same set holds."""
    return np.bitwise_xor.reduce(np.frombuffer(own, np.uint64).reshape(-1, words))
