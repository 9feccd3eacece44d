"""Word and shingle hashes of whole texts, computed on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Words in a shingle.
WIDTH = 5
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _CHUNK + 1), base % (1 << 64), dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of byte x base^place before each place; differences of two hash the bytes between them."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, whatever its place."""
    back = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(chunk[-1])
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Per text, the hashes of its words in order. Words end at ASCII white space; A-Z count as a-z."""
    for chunk in _chunks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(chunk) + b"\n", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        hashes = span_hashes(prefix_sums(data), starts, ends)
        borders = np.cumsum([1] + [len(t) + 1 for t in chunk])
        yield from np.split(hashes, np.searchsorted(starts, borders[1:-1])) if len(chunk) > 1 else [hashes]


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``WIDTH`` words by place; a shorter text is one run, an empty one has none."""
    width = min(WIDTH, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * powers(_BASE, WIDTH + 1)[i + 1]
    return mix(total)
