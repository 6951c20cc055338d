"""Hashed word shingles of whole texts, computed in numpy blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_STEP = 0x9E3779B97F4A7C15
_TABLES: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    """Values of bytes, and powers of the odd step and of its inverse modulo 2^64; made once a process."""
    if not _TABLES:
        _TABLES["byte"] = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
        for name, base in (("power", _STEP), ("inverse", pow(_STEP, -1, 2**64))):
            powers = np.full(_BLOCK + 1, base, dtype=np.uint64)
            powers[0] = 1
            _TABLES[name] = np.multiply.accumulate(powers)
    return _TABLES


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Consecutive parts of ``data`` that end at white space wherever one is near."""
    at = 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            cut = max(data.rfind(b, at, end) for b in (b" ", b"\n"))
            end = cut if cut > at else end
        yield at, data[at:end]
        at = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and start of every word of ``data``, of any length."""
    tables = _tables()
    sums_of_words, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, part in _blocks(data):
        raw = np.frombuffer(part, dtype=np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
        first, last = edge[::2], edge[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tables["byte"][raw] * tables["power"][: len(raw)], dtype=np.uint64)))
        values = (sums[last] - sums[first]) * tables["inverse"][first]
        if at and not _SPACE[data[at - 1]] and not _SPACE[raw[0]]:
            # The last word of the blocks before goes on here.
            sums_of_words[-1][-1:] += values[:1] * np.uint64(pow(_STEP, at - int(starts[-1][-1]), 2**64))
            values, first = values[1:], first[1:]
        if len(first):
            sums_of_words.append(values)
            starts.append(first + at)
    return mix(np.concatenate(sums_of_words)), np.concatenate(starts)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    ASCII letters compare in lower case.  A text of fewer words is one
    shingle of all its words; a null or blank text has none.
    """
    data = [b"" if t is None else t.encode("utf-8", "surrogatepass").lower() for t in texts]
    begins = np.cumsum([0, *[len(d) + 1 for d in data]])
    words, starts = word_hashes(b"\n".join(data))
    bounds = np.searchsorted(starts, begins)
    count = max(0, len(words) - width + 1)
    rolled = np.full(count, np.uint64(width))
    for i in range(width):
        rolled = mix(rolled * np.uint64(_STEP) + words[i : i + count])
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            short = np.full(1, np.uint64(b - a))
            for w in words[a:b]:
                short = mix(short * np.uint64(_STEP) + w)
            yield short
        else:
            yield np.empty(0, np.uint64)
