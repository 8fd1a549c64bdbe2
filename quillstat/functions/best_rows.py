"""Keep the best-scored rows of many queries while their scores arrive in blocks."""

from __future__ import annotations

import numpy as np


class BestRows:
    """The ``k`` highest (score, id) of every query; equal scores go to the smaller id.

    ``least`` holds, for each query, the score that a row must reach to enter. It starts at ``floor`` (the lowest
    number if none is given) and rises once ``k`` rows are held, so callers can skip rows that stay below it.
    """

    def __init__(self, queries: int, k: int, dtype: type = np.int64, floor: np.ndarray | None = None) -> None:
        self.k = k
        self.lowest = np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf
        self.least = np.full(queries, self.lowest, dtype) if floor is None else floor.astype(dtype)
        self.query = np.empty(0, np.int64)
        self.score = np.empty(0, dtype)
        self.id = np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer single rows: ``score[i]`` of row ``ids[i]`` for ``query[i]``."""
        fits = score >= self.least[query]
        query = np.concatenate([self.query, query[fits]])
        score = np.concatenate([self.score, score[fits]])
        ids = np.concatenate([self.id, ids[fits]])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
        last = place == self.k - 1
        self.least[query[last]] = score[last]
        held = place < self.k
        self.query, self.score, self.id = query[held], score[held], ids[held]

    def add_block(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a block: ``scores[i, j]`` of row ``ids[j]`` for ``query[i]``; the lowest number means no offer."""
        if not scores.size:
            return
        limit = self.least[query]
        fits = scores >= limit[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(fits) > 4 * self.k * len(query):
            limit = np.maximum(limit, np.partition(scores, -self.k, axis=1)[:, -self.k])
            fits = scores >= limit[:, None]
        row, column = np.nonzero(fits & (scores > self.lowest))
        self.add(query[row], scores[row, column], ids[column])
