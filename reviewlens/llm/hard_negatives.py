"""Hard negatives for training embeddings, by threshold joins with pruned inverted lists.

For an anchor, its positives are the nearest rows of its own label.  Hard negatives
of a positive are the nearest rows of other labels whose score lies in a window
below the positive's: near enough to be hard, and far enough not to be unlabelled
positives.

Both are threshold joins of anchors with all rows:

1. Rows lie in inverted lists, one for each dimension.  A row is left out of the
   lists of its last dimensions, from where the norm of its suffix is so small that
   these dimensions alone could not lift a pair over the first threshold.
2. Partial scores are accumulated over the lists.  With the norms of what is left of
   both vectors, they bound the score from above, and pairs below the threshold are
   pruned without their other dimensions.
3. Where a window is not filled by the pairs above the threshold, the threshold is
   lowered for that anchor, down to what the window allows, or to its worst row so far.

Anchors and rows are dealt into blocks that meet pair by pair, so neither passes
through Spark's driver and no task holds more than one block of each.

Defined cases: rows with a null id or label, or with a null vector or a null or
non-finite component, take no part.  A shorter vector has zeros for the dimensions it
lacks.  Scores are exact while they and the squares of all norms stay below 2**53.
Equal scores are ranked by ascending id.  A row is no partner of rows with its own id;
other repeated rows are ranked once for each row.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.ranking import Best, first_rows
from reviewlens.llm.shared import saved

#: Anchors, and rows, of a block.
ANCHORS, ROWS = 4096, 8192

#: Anchors and rows whose scores are worked out together.
ANCHOR_STEP, ROW_STEP = 512, 4096

#: Dimensions whose lists are accumulated together.
LISTS = 8

#: Rows leave the lists where the norm of their suffix falls below this part of the longest row's.
OMIT = 0.35

#: The first threshold as a part of the greatest score that is possible or wanted, and what each round leaves of it.
FIRST, LOWER = 0.9, 0.8

#: Pairs that are scored in full together.
PAIRS = 1 << 16

_LEAST, _MOST = -(1 << 62), 1 << 62
_FOUND = "anchor_id long, window int, row_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of every vector from each cut between blocks of lists on; nothing is left after the last."""
    norms = np.sqrt(np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1])
    return np.column_stack([norms[:, ::LISTS], np.zeros(len(vectors))])


class Lists:
    """Inverted lists of some rows, which are sorted so that each list holds the first ones."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = _suffix_norms(vectors)
        cut = np.argmax(norms <= OMIT * norms[:, 0].max(initial=0), axis=1)
        order = np.argsort(-cut, kind="stable")
        self.ids, self.labels, self.vectors, self.cut = ids[order], labels[order], vectors[order], cut[order]
        self.rest = norms[order, self.cut]
        self.ends = [int((cut > block).sum()) for block in range(norms.shape[1] - 1)]

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """The most that each anchor (row) can score with each vector (column), by partial scores and remaining norms."""
        # One more than the bound makes up for rounding.
        most = _suffix_norms(anchors)[:, self.cut] * self.rest + 1
        for block, end in enumerate(self.ends):
            own = slice(block * LISTS, (block + 1) * LISTS)
            most[:, :end] += anchors[:, own] @ self.vectors[:end, own].T
        return most


class Anchors:
    """Some anchors and their windows; ``owner`` is the anchor of each window, in order."""

    def __init__(self, table: pa.Table, width: int, k: int):
        windows = table.column("windows").combine_chunks()
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.vectors = _matrix(table.column("vector"), width)
        self.owner = np.repeat(np.arange(len(self.ids)), windows.value_lengths().to_numpy())
        self.window, self.low, self.high = (windows.flatten().field(f).to_numpy() for f in ("window", "low", "high"))
        self.best = Best(len(self.owner), k)

    def _limits(self) -> np.ndarray:
        """The least score of each anchor that can still matter to one of its windows."""
        out = np.full(len(self.ids), _MOST)
        np.minimum.at(out, self.owner, np.where(self.low <= self.high, np.maximum(self.low, self.best.floor), _MOST))
        return out

    def fill(self, rows: Lists, same_label: bool) -> None:
        """Brings the rows that belong into the windows there, under thresholds that fall until they are full."""
        fits = ((self.labels[:, None] == rows.labels) == same_label) & (self.ids[:, None] != rows.ids)
        bounds = np.where(fits, rows.bounds(self.vectors), -np.inf)
        wanted = np.full(len(self.ids), _LEAST)
        np.maximum.at(wanted, self.owner, self.high)
        limit = self._limits()
        threshold = np.maximum(FIRST * np.minimum(wanted, bounds.max(axis=1)), limit)
        open_ = np.arange(len(self.ids))
        while len(open_):
            anchor, row = np.nonzero(bounds[open_] >= threshold[open_, None])
            anchor = open_[anchor]
            bounds[anchor, row] = -np.inf
            for at in range(0, len(anchor), PAIRS):
                self._add(anchor[at : at + PAIRS], row[at : at + PAIRS], rows)
            self.best.settle()
            limit = self._limits()
            # Done once all rows are scored that could reach the limit.
            open_ = open_[threshold[open_] > limit[open_]]
            lower = np.where(threshold > 1, LOWER * threshold, _LEAST)
            threshold = np.maximum(lower, limit)

    def _add(self, anchor: np.ndarray, row: np.ndarray, rows: Lists) -> None:
        score = np.einsum("ij,ij->i", self.vectors[anchor], rows.vectors[row]).astype(np.int64)
        first = np.searchsorted(self.owner, anchor)
        count = np.searchsorted(self.owner, anchor, "right") - first
        pair = np.repeat(np.arange(len(anchor)), count)
        window = np.arange(len(pair)) + np.repeat(first - np.cumsum(count) + count, count)
        inside = (score[pair] >= self.low[window]) & (score[pair] <= self.high[window])
        self.best.add(window[inside], score[pair[inside]], rows.ids[row[pair[inside]]])


def _join(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in every window of ``anchors``: anchor_id, window, rank, row_id, score."""
    anchor_blocks, row_blocks = (1 + df.count() // size for df, size in ((anchors, ANCHORS), (rows, ROWS)))

    def dealt(df: DataFrame, own: int, other: int, cell: str) -> DataFrame:
        # Both sides may come from one table, so their columns get new names of the same spelling.
        place = F.pmod(F.monotonically_increasing_id(), F.lit(own))
        return df.withColumn("own", place).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1)))).withColumn("cell", F.expr(cell)).select(*(F.col(c).alias(c) for c in [*df.columns, "cell"]))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max((max(t.column("vector").combine_chunks().value_lengths().to_pylist(), default=0) for t in (left, right)), default=0)
        width += -width % LISTS
        lists = []
        for at in range(0, right.num_rows, ROW_STEP):
            part = right.slice(at, ROW_STEP)
            lists.append(Lists(part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width)))
        found = []
        for at in range(0, left.num_rows if width else 0, ANCHOR_STEP):
            own = Anchors(left.slice(at, ANCHOR_STEP), width, k)
            for part in lists:
                own.fill(part, same_label)
            window, score, row = own.best.settle()
            found.append(pa.table([pa.array(own.ids[own.owner[window]], pa.int64()), pa.array(own.window[window], pa.int32()), pa.array(row, pa.int64()), pa.array(score, pa.int64())], ["anchor_id", "window", "row_id", "score"]))
        return pa.concat_tables(found) if found else pa.table({"anchor_id": pa.array([], pa.int64()), "window": pa.array([], pa.int32()), "row_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    left = dealt(anchors, anchor_blocks, row_blocks, f"own * {row_blocks} + other")
    right = dealt(rows, row_blocks, anchor_blocks, f"other * {row_blocks} + own")
    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(run, _FOUND)
    return first_rows(found, ["anchor_id", "window"], [F.desc("score"), F.asc("row_id")], k)


def _percent(part: int) -> Column:
    """``part`` percent of the positive's score, rounded down."""
    return F.expr(f"({part} * positive_score - pmod({part} * positive_score, 100)) div 100")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: float = 0.3, high: float = 0.9, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of the hard negatives in ``rows`` (id, label, vector).

    Scores are inner products of the vectors times ``scale``, rounded down to whole
    numbers.  A negative scores between ``low`` and ``high`` times its positive, both
    in whole percent.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    kept = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)
    kept = saved(kept.select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    anchors = kept.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector")
    kept = kept.select("id", "label", "vector")
    every = anchors.withColumn("windows", F.expr(f"array(struct(0 AS window, {_LEAST}L AS low, {_MOST}L AS high))"))
    near = saved(_join(every, kept, True, positives).select("anchor_id", F.col("rank").alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct("window", (-_percent(-round(100 * low))).alias("low"), _percent(round(100 * high)).alias("high"))
    below = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows")), "id")
    found = _join(below, kept, False, negatives)
    return found.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
