"""Ranked lexical search for many queries at once, which share their common parts.

Queries over one corpus have many words in common, and every score is a sum over
words, so sums over shared sets of words need to be worked out only once:

1. ``share`` mines the term sets.  The terms of each query are put in one common
   order (by the number of queries that hold them, then by which), in which terms
   of the same queries are neighbours.  Neighbours that two queries or more have
   in common become a node, again and again, until no two queries share a pair.
   The nodes form a graph in which each is the sum of two others.
2. A first pass over the documents counts them, their terms and the documents
   that hold each term of the queries.
3. In a second pass each task takes some documents at a time and works out what
   every term adds to their scores, then the accumulators of the shared nodes,
   each once, and at last those of the queries from what is left of them.
   Only the best documents of each query leave the task.

Documents are read where they lie and never shuffled.  Queries are taken in
blocks of bounded size; every block makes both passes.

Defined cases: terms are runs of ASCII letters, digits and all characters beyond
ASCII, with A-Z in lower case.  Null and empty texts hold none and do not count as
documents; a query without terms has no results.  Rows of ``queries`` with the
same id are one query that holds the terms of all of them; a null id is an id of
its own.  Equal scores are ranked by ascending id, null first; documents that
stand in several rows are ranked once for each row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.ranking import Best, first_rows
from reviewlens.llm.shared import saved

#: Most queries, and about the most bytes of their texts, that are searched together.
BLOCK_QUERIES = 2048
BLOCK_BYTES = 4 << 20

#: Accumulators (nodes times documents) that a task holds at once.
CELLS = 1 << 21

_NO_ID = np.iinfo(np.int64).min
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class Shared:
    """Queries as sums of nodes: terms come first, then ``steps`` of nodes that add two earlier ones."""

    terms: dict[bytes, int]
    steps: list[np.ndarray]
    operands: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(step.shape[1] for step in self.steps)


def share(queries: list[set[bytes]]) -> Shared:
    """The graph of term sets that ``queries`` (none of them empty) have in common."""
    holders: dict[bytes, list[int]] = {}
    for i, query in enumerate(queries):
        for term in query:
            holders.setdefault(term, []).append(i)
    order = sorted(holders, key=lambda t: (-len(holders[t]), holders[t], t))
    number = {term: i for i, term in enumerate(order)}
    parts = [sorted(number[t] for t in query) for query in queries]
    steps, nodes = [], len(order)
    while True:
        common = Counter(pair for own in parts for pair in zip(own, own[1:]))
        made: dict[tuple[int, int], int] = {}
        for i, own in enumerate(parts):
            out, k = [], 0
            while k < len(own):
                here = common[own[k], own[k + 1]] if k + 1 < len(own) else 0
                after = common[own[k + 1], own[k + 2]] if k + 2 < len(own) else 0
                if here > 1 and here >= after:
                    out.append(made.setdefault((own[k], own[k + 1]), nodes + len(made)))
                    k += 2
                else:
                    out.append(own[k])
                    k += 1
            parts[i] = out
        if not made:
            break
        steps.append(np.array(list(made)).T)
        nodes += len(made)
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return Shared(number, steps, np.array([p for own in parts for p in own], np.int64), starts)


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each term of ``vocabulary`` the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_terms = np.zeros(len(vocabulary) + 1, np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                found = terms(text.as_py())
                n_docs, n_terms = n_docs + bool(found), n_terms + len(found)
                own = list(map(vocabulary.get, set(found), repeat(len(vocabulary))))
                held[own] += 1
        own = np.flatnonzero(held[:-1])
        counts = [*held[own].tolist(), n_docs, n_terms]
        yield pa.RecordBatch.from_arrays([pa.array([*own.tolist(), -1, -2], pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    counted = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counted.collect()}
    return found.pop(-1, 0), found.pop(-2, 0), np.array([found.get(i, 0) for i in range(len(vocabulary))], np.int64)


def _counts(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """How often each term (row) stands in each text (column), and the terms of each text."""
    found = [terms(t) for t in texts]
    lengths = np.array([len(f) for f in found], np.int64)
    code = np.fromiter((c for f in found for c in map(vocabulary.get, f, repeat(-1))), np.int64, lengths.sum())
    text = np.repeat(np.arange(len(texts)), lengths)
    place = (code * len(texts) + text)[code >= 0]
    return np.bincount(place, minlength=len(vocabulary) * len(texts)).reshape(-1, len(texts)), lengths


def _best(docs: DataFrame, ids: pa.Array, shared: Shared, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query in each task."""
    schema = T.StructType.fromDDL("item_id long, doc_id long, score long")
    size = max(1, CELLS // (1 + shared.nodes + len(shared.operands)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            rows = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            column = batch.column("text").cast(pa.binary())
            for at in range(0, batch.num_rows, size):
                times, lengths = _counts(column.slice(at, size).to_pylist(), shared.terms)
                length = 50 + 50 * lengths * n_docs // n_terms
                sums = np.zeros((shared.nodes, len(lengths)), np.int64)
                term, doc = np.nonzero(times)
                n = times[term, doc]
                sums[term, doc] = weights[term] * (1_000_000_000 * n // (1000 * n + 20 * length[doc]))
                made = len(shared.terms)
                for left, right in shared.steps:
                    np.add(sums[left], sums[right], out=sums[made : made + len(left)])
                    made += len(left)
                scores = np.add.reduceat(sums[shared.operands], shared.starts, axis=0)
                query, doc = np.nonzero(scores >= np.maximum(best.floor, 1)[:, None])
                best.add(query, scores[query, doc], rows[at : at + size][doc])
        query, score, row = best.settle()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(row, mask=row == _NO_ID), pa.array(score)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best rows of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A term adds more the rarer it is among documents and the more of a document it
    makes up, with less for every further time it stands there.
    """
    queries = queries.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = queries.agg(F.countDistinct("item_id"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(size[0] // BLOCK_QUERIES, size[1] // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        held: dict[int | None, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            held.setdefault(row["item_id"], set()).update(terms(row["text"].encode("utf-8", "surrogatepass")))
        held = {i: own for i, own in held.items() if own}
        shared = share(list(held.values()))
        n_docs, n_terms, held_by = _statistics(docs, shared.terms) if held else (0, 0, np.empty(0, np.int64))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
        # Without a term in any document there is nothing to rank.
        own = _best(docs if n_terms else docs.limit(0), pa.array(held, pa.int64()), shared, weights, n_docs, max(n_terms, 1), k)
        own = saved(own, "ranked") if blocks > 1 else own
        found = own if found is None else found.unionByName(own)
    return first_rows(found, ["item_id"], [F.desc("score"), F.asc_nulls_first("doc_id")], k).select("item_id", "rank", "doc_id", "score")
