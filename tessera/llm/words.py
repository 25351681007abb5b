"""Words of whole texts as arrays: hashes, shapes and places, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Bytes of text handled at a time, so that the arrays stay a few dozen MB whatever a batch holds.
BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Shape classes: 1 upper case, 2 lower case and letters beyond ASCII, 3 digits; other characters stand for themselves.
_CLASS = np.arange(256)
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("a"):ord("z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[128:] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


_held_powers: dict[int, np.ndarray] = {}  # the longest row of powers so far, for each base


def _powers(n: int, base: int) -> np.ndarray:
    if len(_held_powers.get(base, ())) < n:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        _held_powers[base] = np.cumprod(out, dtype=np.uint64)
    return _held_powers[base]


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each slice [begin, end) of ``values``, alike wherever the slice lies."""
    n, base = 1 << max(len(values), 1).bit_length(), 0x5851F42D4C957F2D
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(n, base)[:len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers(n, pow(base, -1, 1 << 64))[begin])


class Words:
    """Words (runs without ASCII white space) of a block of texts: ``hashes`` of the words and
    ``offsets``, where text i has the words offsets[i] to offsets[i + 1]."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        space = np.ones(len(self.data) + 1, bool)
        np.take(_SPACE, self.data, out=space[1:])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        if len(self.end) < len(self.begin):
            self.end = np.append(self.end, len(self.data))
        bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
        self.offsets = np.searchsorted(self.begin, bounds)
        self.hashes = run_hashes(byte_values()[self.data], self.begin, self.end)

    def shapes(self) -> np.ndarray:
        """A hash of each word's shape: the classes of its characters, repeats left out."""
        classes = _CLASS[self.data]
        change = np.ones(len(classes), bool)
        change[1:] = classes[1:] != classes[:-1]
        change[self.begin] = True
        at = np.flatnonzero(change)
        return run_hashes(byte_values()[classes[at]], np.searchsorted(at, self.begin), np.searchsorted(at, self.end))


def blocks(texts: Sequence[str | None], lower: bool = True, most: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """The texts' words in blocks of about ``most`` bytes, each with the place of its first
    text. Null is an empty text; ``lower`` lower-cases A-Z."""
    begun, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and size + len(data) > most:
            yield begun, Words(held)
            begun, held, size = i, [], 0
        held.append(data.lower() if lower else data)
        size += len(data)
    if held:
        yield begun, Words(held)
