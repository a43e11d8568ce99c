"""The best rows of many rankings, kept in a task and then over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that wait in a task before the best ones are sorted out.
PENDING = 1 << 16

#: Parts in which a ranking is cut down before its rows meet in one task.
PARTS = 32


class Best:
    """For each of ``size`` rankings, the ``k`` rows of highest score; equal scores go by ascending id."""

    def __init__(self, size: int, k: int):
        self.k = k
        #: The least score that can still enter a ranking.
        self.floor = np.full(size, np.iinfo(np.int64).min)
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._pending = 0

    def add(self, ranking: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self._parts.append((ranking, score, row))
        self._pending += len(ranking)
        if self._pending > PENDING:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranking, score and id of all rows that are in a ranking so far."""
        if not self._parts:
            return (np.empty(0, np.int64),) * 3
        ranking, score, row = (np.concatenate(x) for x in zip(*self._parts))
        order = np.lexsort((row, -score, ranking))
        ranking, score, row = ranking[order], score[order], row[order]
        place = np.arange(len(ranking)) - np.searchsorted(ranking, ranking)
        last = place == self.k - 1
        self.floor[ranking[last]] = score[last]
        best = place < self.k
        kept = ranking[best], score[best], row[best]
        self._parts, self._pending = [kept], 0
        return kept


def first_rows(rows: DataFrame, keys: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every key in ``order``, with their rank from 1.

    Each ranking is cut down in several parts first, so no task sorts all that
    the other tasks found for one key.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))
    cut = rows.withColumn("_part", part).withColumn("_place", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    ranked = cut.where(F.col("_place") <= k).withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(rank) <= k).drop("_part", "_place")
