"""Runs of words that repeat three times or more, caught while words are appended.

Every completed block of a power of two words is a catcher.  A window of as many
words, ending at a newly appended one, is compared with the one catcher that lies
between one and two block lengths before it.  If both are the same, the words
around them repeat at that distance: the match is extended to both sides, by
windows of halving length, and grows on while further words agree.  A run with
period p has a stretch of 2p words that equal those p later, so it holds a whole
block of the length that belongs to p, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import MIX, portions, word_hashes
from tillroll.session import ship_code_with_tasks


class RunCatcher:
    """Finds the runs of a growing sequence of word hashes.

    A run has ``min_length`` words or more and repeats its smallest period at
    least three times.  ``longest`` bounds a run's length where it is known, as in
    short texts set apart by words of their own; longer blocks are then spared.
    """

    def __init__(self, min_length: int = 24, longest: int | None = None):
        self.min_length, self.longest = min_length, longest
        self.smallest = max(0, (min_length // 3).bit_length() - 1)  # the smallest blocks have 2**smallest words
        self.size = 0
        self.windows = [np.zeros(64, dtype=np.uint64)]  # by level k: hashes of the 2**k words from each place on
        self.open = np.zeros((0, 2), dtype=np.int64)  # start and period of matches that reach the last word
        self.closed = []

    def append(self, words: np.ndarray) -> None:
        old, self.size = self.size, self.size + len(words)
        self._put(0, old, words)
        longest = min(self.size, self.longest or self.size)
        level = 1
        while 3 << level <= longest or level <= self.smallest:
            half = 1 << level - 1
            first, last = max(0, old - 2 * half + 1), self.size - 2 * half + 1
            if last <= first:
                break
            if level == len(self.windows):
                self.windows.append(np.zeros(64, dtype=np.uint64))
                first = 0
            lower = self.windows[level - 1]
            left = lower[first:last]
            self._put(level, first, (left ^ (left >> np.uint64(29))) * MIX + lower[first + half:last + half])
            level += 1
        grown = self._common(np.full(len(self.open), old) - self.open[:, 1], np.full(len(self.open), old), forward=True)
        found = [np.column_stack((self.open, old + grown))]
        for level in range(self.smallest, len(self.windows)):
            for distance in range(1 if level == self.smallest else 2, 3):
                found.append(self._caught(level, distance, max(0, old - (1 << level) + 1), np.concatenate(found)))
        self._merge(np.concatenate(found))

    def runs(self) -> np.ndarray:
        """Start, length and period of every run so far, by start, then period."""
        found = np.concatenate([*self.closed, np.column_stack((self.open, np.full(len(self.open), self.size)))])
        start, period, end = found.T
        length = end - start
        found = np.column_stack((start, length, period))[length >= np.maximum(self.min_length, 3 * period)]
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        # The same words may have matched at a multiple of the period too.
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[fresh]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _put(self, level: int, at: int, values: np.ndarray) -> None:
        held = self.windows[level]
        if at + len(values) > len(held):
            held = np.concatenate((held[:at], np.zeros(at + 2 * len(values), dtype=np.uint64)))
            self.windows[level] = held
        held[at:at + len(values)] = values

    def _caught(self, level: int, distance: int, first: int, known: np.ndarray) -> np.ndarray:
        """Start, period and end of the matches that windows from ``first`` on make with their catchers.

        ``distance`` counts blocks: 1 for the catcher that starts just before a window, 2 for the one before that.
        """
        width, hashes = 1 << level, self.windows[level]
        block = max(distance - 1, (first - 1) // width)
        first, last = max(first, block * width + 1), self.size - width + 1
        if last <= first:
            return known[:0]
        catchers = hashes[(block - distance + 1) * width:last:width]
        same = np.repeat(catchers, width)[first - 1 - block * width:][:last - first] == hashes[first:last]
        # Where the block before has matched at the same distance, this one belongs to the same run.
        fresh = same.copy()
        fresh[width:] &= ~same[:-width]
        right = np.flatnonzero(fresh) + first
        left = ((right - 1) // width - distance + 1) * width
        # Within a run whose period fits in the block, a match is at a multiple of that period and adds nothing.
        start, period, end = known[(known[:, 2] - known[:, 0] >= 3 * known[:, 1]) & (known[:, 1] <= width)].T
        order = np.argsort(start)
        reach = np.maximum.accumulate(np.concatenate(([0], end[order])))
        new = reach[np.searchsorted(start[order], left, side="right")] < right + width
        left, right = left[new], right[new]
        start = left - self._common(left, right, forward=False)
        end = right + width + self._common(left + width, right + width, forward=True)
        return np.column_stack((start, right - left, end))

    def _common(self, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from both places on, or before them, are the same."""
        length = np.zeros(len(left), dtype=np.int64)
        if not len(left):
            return length
        top = len(self.windows) - 1
        for level in range(top, -1, -1):
            width, hashes = 1 << level, self.windows[level]
            live = np.arange(len(left))
            while len(live):
                a = left[live] + length[live] if forward else left[live] - length[live] - width
                b = a + right[live] - left[live]
                live = live[(a >= 0) & (b + width <= self.size)]
                a = left[live] + length[live] if forward else left[live] - length[live] - width
                live = live[hashes[a] == hashes[a + right[live] - left[live]]]
                length[live] += width
                if level < top:
                    break
        return length

    def _merge(self, found: np.ndarray) -> None:
        """Keep what has ended as a run, and what may still become one."""
        start, period, end = found.T
        done = end < self.size
        long = end - start >= np.maximum(self.min_length, 3 * period)
        if (done & long).any():
            self.closed.append(np.unique(found[done & long], axis=0))
        still = np.unique(found[~done][:, :2], axis=0)  # by start, then period
        if len(still):
            first = np.concatenate(([True], still[1:, 0] != still[:-1, 0]))
            least = still[first, 1][np.cumsum(first) - 1]
            # Where a shorter period has held for long enough, a longer one is a multiple of it.
            still = still[first | (self.size - still[:, 0] < still[:, 1] + least)]
        self.open = still


def text_runs(texts: list[bytes], min_length: int) -> list[tuple[np.ndarray, bytes]]:
    """Each text's runs, and its words without the repeats, joined by spaces."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1)  # each text is followed by a word that occurs nowhere else
    starts = ends - sizes - 1
    joined = np.zeros(ends[-1], dtype=np.uint64)
    joined[ends - 1] = np.arange(1, len(texts) + 1, dtype=np.uint64) * MIX
    inside = np.ones(len(joined), dtype=bool)
    inside[ends - 1] = False
    joined[inside] = word_hashes([word for w in words for word in w])
    catcher = RunCatcher(min_length, longest=int(sizes.max()))
    catcher.append(joined)
    runs = catcher.runs()
    bounds = np.searchsorted(runs[:, 0], np.append(starts, ends[-1])) if len(runs) else np.zeros(len(texts) + 1, dtype=int)
    found = []
    for i, text in enumerate(words):
        own = runs[bounds[i]:bounds[i + 1]] - [starts[i], 0, 0] if bounds[i] < bounds[i + 1] else runs[:0]
        if len(own):
            repeats = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(repeats, own[:, 0] + own[:, 2], 1)
            np.add.at(repeats, own[:, 0] + own[:, 1], -1)
            text = [text[j] for j in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
        found.append((own, b" ".join(text)))
    return found


def find_runs(docs: DataFrame, min_length: int = 24, text_col: str = "text") -> Column:
    """A column of each text's ``runs`` (start, length, period; by start, then period) and ``collapsed`` text.

    A run is a stretch of words that repeats its smallest period three times or
    more, has at least ``min_length`` words and cannot be made longer.  Places
    count words, split at ASCII white space, from 0.  The collapsed text keeps
    the first period of every run and all words outside runs, joined by one
    space.  Null and blank texts have no runs and an empty collapsed text.
    """
    ship_code_with_tasks()

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for portion in portions(batch) for row in text_runs(portion, min_length)]
            yield pd.DataFrame({
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own, _ in found],
                "collapsed": [text.decode("utf-8") for _, text in found]}, dtype=object)

    return runs(docs[text_col])
