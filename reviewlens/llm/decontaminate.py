"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks into a document when matching passages, its tiles, cover
enough of it, in whatever order they stand.  Seeds of ``min_match`` words join
the documents with the items that share them.  For each such pair, running
Karp-Rabin looks for the longest matches first, marks them so that tiles never
overlap in either text, and goes on with shorter ones down to the seed length.

The items are the smaller side and are sent to the tasks in blocks of bounded
size; documents are scanned once for each block and never shuffled.

Defined cases: words are runs of letters and digits, in lower case; an item with
fewer words than a seed must occur whole; items and documents without words
never match; repeated items and repeated documents are each reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORDS = re.compile(r"[^\W_]+")
_BASE = 0x9E3779B97F4A7C15

LEAKS = "item_id long, coverage double, tiled_words int, longest_tile int"


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def tiles(item: list[int], doc: list[int], min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in doc, length), longest first, none overlapping.

    Negative numbers match nothing.
    """
    taken_item, taken_doc = [w < 0 for w in item], [w < 0 for w in doc]
    found: list[tuple[int, int, int]] = []
    size = max(min_match, len(item) // 2)
    while True:
        longest = 0
        matches = []
        starts = defaultdict(list)
        for i, h in _rolling(item, taken_item, size):
            starts[h].append(i)
        # Where the last match of each diagonal ends; starts inside of it would only find its tail again.
        ends: dict[int, int] = {}
        for j, h in _rolling(doc, taken_doc, size):
            for i in starts.get(h, ()):
                if j < ends.get(j - i, 0):
                    continue
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and not taken_item[i + n] and not taken_doc[j + n]:
                    n += 1
                if n == len(item):
                    return [(i, j, n)]  # nothing can be longer than the whole item
                if n >= size:
                    matches.append((-n, i, j))
                    longest = max(longest, n)
                    ends[j - i] = j + n
        if longest > 2 * size:
            size = longest
            continue
        again = False
        for n, i, j in sorted(matches):
            if any(taken_item[i : i - n]) or any(taken_doc[j : j - n]):
                again = True  # what is left of it may still be long enough
                continue
            taken_item[i : i - n] = [True] * -n
            taken_doc[j : j - n] = [True] * -n
            found.append((i, j, -n))
        if again:
            continue
        if size == min_match:
            return found
        size = max(min_match, size // 2)


def _rolling(words: list[int], taken: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Starts and Karp-Rabin hashes of the runs of ``size`` words that no tile covers."""
    top = pow(_BASE, size, 1 << 61)
    h = free = 0
    for k, word in enumerate(words):
        if taken[k]:
            h = free = 0
            continue
        h = (h * _BASE + word + 1) % (1 << 61)
        free += 1
        if free > size:
            h = (h - top * (words[k - size] + 1)) % (1 << 61)
        if free >= size:
            yield k - size + 1, h


class Benchmark:
    """Items as word numbers, with an index of the seeds they hold."""

    def __init__(self, items: list[tuple[int, str]], min_match: int):
        self.min_match = min_match
        self.number: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = [self.number.setdefault(w, len(self.number)) for w in words_of(text)]
            if words:
                self.items.append((item_id, words))
        by_size: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, (_, words) in enumerate(self.items):
            size = min(min_match, len(words))
            for h in self._seeds(np.array(words, np.int64), size).tolist():
                by_size[size][h].add(k)
        self.seeds = {size: (np.array(sorted(held), np.uint64), dict(held)) for size, held in by_size.items()}

    @staticmethod
    def _seeds(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each place on."""
        h = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            h = h * np.uint64(_BASE) + words[k : k + len(h)].astype(np.uint64) + np.uint64(1)
        return h

    def leaks(self, text: str | None, min_coverage: float) -> Iterator[dict]:
        words = words_of(text)
        ids = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        for size, (hashes, holders) in self.seeds.items():
            # Only runs of words that the items know can hold a seed.
            unknown = np.concatenate(([0], np.cumsum(ids < 0)))
            at = np.flatnonzero(unknown[size:] == unknown[: len(unknown) - size]) if len(ids) >= size else np.empty(0, np.int64)
            if not len(at):
                continue
            h = self._seeds(ids, size)[at]
            hit = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            shared = hashes[hit] == h
            places: dict[int, list[int]] = defaultdict(list)
            for i, seed in zip(at[shared].tolist(), h[shared].tolist()):
                for k in holders[seed]:
                    places[k].append(i)
            for k, starts in places.items():
                item_id, item = self.items[k]
                # Every tile is made of seeds, so the words under seeds are all that can match.
                part: list[int] = []
                end = -1
                for i in starts:
                    if i > end:
                        part.append(-1)
                        end = i
                    part += ids[end : i + size].tolist()
                    end = i + size
                found = tiles(item, part, size)
                covered = sum(n for _, _, n in found)
                if covered >= min_coverage * len(item):
                    yield {"item_id": item_id, "coverage": covered / len(item), "tiled_words": covered, "longest_tile": max(n for _, _, n in found)}


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5, block_chars: int = 1 << 24) -> DataFrame:
    """One row for each document and benchmark item that leaks into it: doc_id and ``LEAKS``.

    ``benchmark`` (item_id, text) is cut by a hash of the text into blocks of about ``block_chars``.
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(LEAKS)])
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    spark = docs.sparkSession

    def scan(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Benchmark([(r["item_id"], r["text"]) for r in own], min_match))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow = None
            for batch in batches:
                arrow = pa.schema([batch.schema.field("doc_id"), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiled_words", pa.int32()), ("longest_tile", pa.int32())])
                rows = [{"doc_id": i.as_py(), **leak} for i, t in zip(*batch.columns) for leak in shared.value.leaks(t.as_py(), min_coverage)]
                yield pa.RecordBatch.from_pylist(rows, arrow)

        return docs.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(scan, range(blocks)))
