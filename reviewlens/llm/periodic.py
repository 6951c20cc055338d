"""Runs of repeated words, found by online dyadic square catching.

A run is a stretch of words that repeats itself with some period.  Every
completed block of a power-of-two number of words has a catcher: it waits
for its words to return one to two block lengths later.  Each appended word
completes one suffix per block length, and that suffix has a single block
to be compared with.  An equal one starts a square, whose ends then grow
word by word; squares of one period that touch are one run.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reviewlens.llm.shingles import mix

# Words appended at a time, so that long texts need little memory beside their words.
APPENDED = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Runs in a sequence of word numbers to which words are appended.

    A run repeats at least ``copies`` times and has at least ``least`` words.
    """

    def __init__(self, copies: int = 4, least: int = 6):
        self.copies, self.least = copies, least
        self.words = np.empty(0, np.int64)
        self.windows: list[np.ndarray] = []  # hashes of all stretches of 1, 2, 4, ... words
        self.latest: dict[int, tuple[int, int]] = {}  # newest stretch of each period
        self.growing: list[int] = []  # periods whose newest stretch reaches the last word
        self.closed: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words and catch the squares that they complete."""
        self.words = np.concatenate((self.words, words))
        for period in self.growing:
            start, end = self.latest[period]
            self.latest[period] = (start, end + self._equal(end, end - period, 1))
        n, size, level = len(self.words), 1, 0
        while 2 * size <= n:
            fresh = self._extend_windows(level, size)
            self._catch(self.windows[level], size, max(size, fresh))
            size, level = 2 * size, level + 1
        self.growing = [p for p, (_, end) in self.latest.items() if end == n]

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start and period."""
        found = self.closed + [(a, b, p) for p, (a, b) in self.latest.items()]
        return sorted((a, b - a, p) for a, b, p in found if self._long(a, b, p) and self._smallest(a, p))

    def _extend_windows(self, level: int, size: int) -> int:
        """Hash the stretches of ``size`` words that the new words completed; the first one's start."""
        if level == len(self.windows):
            self.windows.append(np.empty(0, np.uint64))
        known, total = len(self.windows[level]), len(self.words) - size + 1
        if level == 0:
            fresh = mix(self.words[known:].astype(np.uint64) + _STEP)
        else:
            halves, half = self.windows[level - 1], size // 2
            fresh = mix(halves[known:total] * _STEP + halves[known + half : total + half])
        self.windows[level] = np.concatenate((self.windows[level], fresh))
        return known

    def _catch(self, windows: np.ndarray, size: int, first: int) -> None:
        """Compare each suffix from ``first`` on with the one block that is its distance away."""
        skipped = first // size
        blocks = np.repeat(windows[(skipped - 1) * size : len(windows) - size : size], size)
        equal = np.flatnonzero(windows[first:] == blocks[first - skipped * size :][: len(windows) - first])
        if not len(equal):
            return
        suffix = equal + first
        block = (suffix // size - 1) * size
        # Inside a run of a period up to ``size``, larger periods are its multiples.
        known = sorted((a, b) for a, b in [*((a, b) for a, b, p in self.closed if p <= size), *(s for p, s in self.latest.items() if p <= size)])
        if known:
            starts, ends = np.array(known).T
            at = np.searchsorted(starts, block, side="right")
            outside = np.concatenate(([0], np.maximum.accumulate(ends)))[at] < suffix + size
            suffix, block = suffix[outside], block[outside]
        period = suffix - block
        order = np.lexsort((suffix, period))
        suffix, period = suffix[order].tolist(), period[order].tolist()
        at = 0
        while at < len(suffix):
            q, i = period[at], suffix[at]
            start, end = self.latest.get(q, (0, 0))
            if not (start <= i - q and i + size <= end):
                if self._long(start, end, q):
                    self.closed.append((start, end, q))
                start = i - q - self._equal(i - q - 1, i - 1, -1)
                end = i + size + self._equal(i + size, i + size - q, 1)
                self.latest[q] = (start, end)
            # Later squares of this period that lie in the stretch add nothing.
            at = max(at + 1, bisect_right(suffix, end - size, at, bisect_right(period, q, at)))

    def _equal(self, a: int, b: int, step: int) -> int:
        """How many words in a row are equal from ``a`` and ``b`` on, forwards or backwards."""
        count, width = 0, 16
        while True:
            if step > 0:
                x, y = self.words[a + count : a + count + width], self.words[b + count : b + count + width]
            else:
                low = max(0, min(a, b) - count - width + 1)
                width = max(0, min(a, b) - count - low + 1)
                x, y = (self.words[c - count - width + 1 : c - count + 1][::-1] for c in (a, b))
            y = y[: len(x)]
            if not len(x):
                return count
            different = x != y
            if different.any():
                return count + int(different.argmax())
            count, width = count + len(x), 2 * width

    def _long(self, start: int, end: int, period: int) -> bool:
        return end - start >= max(self.least, self.copies * period)

    def _smallest(self, start: int, period: int) -> bool:
        """Whether no part of the period repeats throughout it."""
        twice, rest, factor = self.words[start : start + 2 * period], period, 2
        while rest > 1:
            if factor * factor > rest:
                factor = rest
            if rest % factor:
                factor += 1
                continue
            part = period // factor
            if np.array_equal(twice[part:], twice[:-part]):
                return False
            rest //= factor
        return True


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``."""
    catcher, numbers = SquareCatcher(), pd.factorize(np.array(words, dtype=object))[0]
    for at in range(0, len(numbers), APPENDED):
        catcher.append(numbers[at : at + APPENDED])
    return catcher.runs()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): the runs of every document, and its words without the repetitions.

    ``runs`` holds (start, length, period) counted in words, by start and
    period.  A run repeats its first ``period`` words at least three more
    times, has at least six words and ends where the repetition does.
    ``collapsed`` keeps those first words only and joins all words that stay
    by single spaces.  A null or blank text has no runs and collapses to an
    empty one.  Every input row gives one row, whatever it repeats; extra
    columns are ignored and an empty table gives no rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 300):
                part, runs, collapsed = batch.iloc[at : at + 300], [], []
                for text in part["text"]:
                    words = [] if text is None else text.encode().split()
                    found = runs_of(words)
                    if found:
                        kept = np.ones(len(words), dtype=bool)
                        for start, length, period in found:
                            kept[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    runs.append([{"start": a, "length": n, "period": p} for a, n, p in found])
                    collapsed.append(b" ".join(words).decode())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "runs": runs, "collapsed": collapsed})

    schema = "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInPandas(search, schema)
