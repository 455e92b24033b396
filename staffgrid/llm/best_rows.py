"""Keep the best-scoring rows of many searches at once, in a task that sees the rows bit by bit."""

from __future__ import annotations

import numpy as np


class BestRows:
    """The ``top`` rows with the highest whole-number scores of each search; equal scores go to the smaller row id.

    ``least`` is the score that a row needs to be among a search's best so far. Callers may leave out rows below it.
    """

    def __init__(self, searches: int, top: int, least: int):
        self.top, self.least, self._held = top, np.full(searches, least, np.int64), 0
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, search: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Offer rows; each has the number of its search, its id and its score."""
        self._found.append((search, row, score))
        self._held += len(search)
        if self._held > 4 * self.top * len(self.least):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, row id and score of the best rows so far, in order of search and rank."""
        if not self._found:
            return (np.zeros(0, np.int64),) * 3
        search, row, score = (np.concatenate(x) for x in zip(*self._found))
        order = np.lexsort((row, ~score, search))
        search, row, score = search[order], row[order], score[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        last, kept = rank == self.top - 1, rank < self.top
        self.least[search[last]] = score[last]
        self._found, self._held = [(search[kept], row[kept], score[kept])], int(kept.sum())
        return self._found[0]
