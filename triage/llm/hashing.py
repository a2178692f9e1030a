"""Vectorized word and shingle hashing of whole texts, used inside Spark tasks.

Words are runs of bytes other than ASCII white space.  A block of texts is
laid out as one byte array, and every word's hash comes from prefix sums of a
polynomial over that array, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def encode(texts: Sequence[str | None]) -> list[bytes]:
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes each; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


class Words:
    """Words of a block of texts: hashes, byte spans, and where each text's words begin.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; ``starts``
    and ``ends`` are byte positions in ``buffer``, where text ``i`` begins at
    ``origins[i]``.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = True):
        raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.buffer = LOWER[raw] if lower else raw
        sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.origins = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.concatenate([[False], ~SPACE[self.buffer]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = turns[0::2], turns[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
        n = len(self.buffer)
        if not hasattr(self, "_sums"):
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(BYTE_CODES[self.buffer] * _power(BASE, n), out=sums[1:])
            self._sums = sums
        return mix((self._sums[ends] - self._sums[starts]) * _power(BASE_INVERSE, n + 1)[starts])


class Rolling:
    """Karp-Rabin hashes of all runs of a sequence, for any length, from one pass over it."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def runs(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` values that starts at each place."""
        whole = self.sums[length:] - self.sums[:len(self.sums) - length]
        return whole * _power(BASE_INVERSE, len(whole))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the values from each start up to its end."""
        return (self.sums[ends] - self.sums[starts]) * _power(BASE_INVERSE, len(self.sums))[starts]


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and where each text's runs begin.

    A text with fewer words gives one run of all its words; one without words gives none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    rolled = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for j in range(size):
        rolled = rolled * np.uint64(BASE) + hashes[j:j + len(rolled)]
    first = np.repeat(bounds[:-1] - out[:-1], runs) + np.arange(out[-1])
    values = np.zeros(out[-1], dtype=np.uint64)
    whole = np.repeat(counts >= size, runs)
    values[whole] = rolled[first[whole]]
    few = np.flatnonzero((counts > 0) & (counts < size))
    short = counts[few].astype(np.uint64)
    for j in range(size - 1):
        more = counts[few] > j
        short[more] = short[more] * np.uint64(BASE) + hashes[bounds[few[more]] + j]
    values[out[few]] = short
    return mix(values), out


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and where each text's values begin."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def reduce_texts(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: int = 0) -> np.ndarray:
    """Reduce each text's values with ``ufunc``; texts without values give ``empty``."""
    result = np.full(len(bounds) - 1, empty, dtype=values.dtype)
    filled = np.diff(bounds) > 0
    if filled.any():
        result[filled] = ufunc.reduceat(values, bounds[:-1][filled])
    return result


def signatures(values: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature of each text's values: a row of ``coordinates`` hashes.

    Each is the least value in another pseudo-random order, made distinct from the
    same value at other coordinates.
    """
    seeds = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * np.uint64(BASE))
    rows = [reduce_texts(np.minimum, values * (odd | np.uint64(1)) + shift, bounds)
            for odd, shift in zip(seeds[:coordinates], seeds[coordinates:])]
    return mix(np.stack(rows, axis=1) + np.arange(coordinates, dtype=np.uint64))
