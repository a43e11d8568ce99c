"""Removal of repeated passages, by the interval tree of a distributed, sparse suffix array.

A byte goes if a string of ``width`` bytes that covers it also starts earlier: in
a document with a smaller id, or further up in the same one.

Sorting every suffix of a corpus would shuffle several times its size, so the
array is sparse.  In each window of ``width`` bytes, one short gram (the one with
the least hash) is its anchor.  Equal windows have equal anchors, so only
suffixes that start at the same gram can hold a common window, and these are
brought together by the gram's hash:

1. Each run of windows with one anchor is a piece.  Equal pieces are settled by
   their hashes: the first stays, the others go whole.  Tasks do so among their
   own pieces before anything is shuffled, so a passage that a third of all
   documents share is one row for each batch.
2. For grams that stand in several different pieces, the first of each comes
   with its bytes.  Their suffixes are sorted, and a stack scan over the common
   prefixes gives the intervals of the suffix array.  In each interval, the texts
   to the left are tested for diversity, which splits it into groups that cannot
   be extended on either side: the maximal repeats, with all their occurrences.
   Every group keeps its first occurrence.
3. A gram in more than ``MAX_PIECES`` pieces is dealt out by whole windows instead,
   so no task has to sort an unbounded group.

Documents are shuffled once and joined twice, with the second join reusing the
shuffled rows.

Defined cases: null texts are empty; a null id comes before all others; rows that
share an id are separate documents in the order of a hash of their texts, and
equal rows are the same place, so neither is the other's earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 32
#: Different pieces of one gram that are sorted as suffixes; beyond, their windows are dealt out one by one.
MAX_PIECES = 64

#: Bytes whose anchors are sought together: so few that the arrays stay in the cache
#: and their memory is used again instead of being asked of the system each time.
STEP = 1 << 13

_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, 5, np.uint64) * np.uint64(2) + np.uint64(1)

# A place is (_id, _loc): the document's id, then a hash of its text (31 bits) above the offset (32 bits).
# A shape holds the number of windows and, above 16 bits, the anchor's offset; WINDOW marks a window on its own.
# Rows of "shape" 0 or less are settled: so many bytes from the place on are to go.
WINDOW = 1 << 33
_PIECES = "bucket long, piece long, _id long, _loc long, shape long"
_ASKED = "bucket long, _id long, _loc long, shape long"
_CONTEXTS = "bucket long, _id long, _loc long, shape long, context binary"


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    h = _VALUES[data]
    for k, factor in enumerate(_FACTORS):
        h = h[: -(1 << k)] * factor + h[1 << k :]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Document, anchor, gram, first window and end of windows of every piece; places are offsets into ``data``."""
    firsts, ats, grams = [], [], []
    span = width - GRAM + 1
    for at in range(0, len(data) - width + 1, STEP):
        h = _grams(data[at : at + STEP + width - 1])
        # The place in the low bits makes the least one the leftmost of equal grams.
        least = (h & _HIGH) | np.arange(len(h), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        place = (least & _LOW).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        firsts.append(first + at)
        ats.append(place[first] + at)
        grams.append(h[place[first]])
    if not firsts:
        return (np.empty(0, np.int64),) * 5
    first, anchor, gram = np.concatenate(firsts), np.concatenate(ats), np.concatenate(grams).view(np.int64)
    new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    first, anchor, gram = first[new], anchor[new], gram[new]
    end = np.append(first[1:], len(data) - width + 1)
    doc = np.searchsorted(offsets, anchor, "right") - 1
    first, end = np.maximum(first, offsets[doc]), np.minimum(end, offsets[doc + 1] - width + 1)
    own = end > first
    return doc[own], anchor[own], gram[own], first[own], end[own]


def _bytes(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of a text column end to end, and where each text starts."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return memoryview(data if data is not None else b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = _bytes(batch.column("text"))
            doc, anchor, gram, first, end = anchors(np.frombuffer(data, np.uint8), offsets, width)
            digest = xxhash.xxh3_64_intdigest
            piece = np.array([digest(data[a:b]) for a, b in zip(first.tolist(), (end + width - 1).tolist())], np.uint64).view(np.int64)
            ids = batch.column("_id").to_numpy()[doc]
            loc = (batch.column("_hash").to_numpy()[doc] << 32) + first - offsets[doc]
            order = np.lexsort((loc, ids, piece, gram))
            again = np.zeros(len(order), bool)
            p, g, i, s = piece[order], gram[order], ids[order], loc[order]
            same = (p[1:] == p[:-1]) & (g[1:] == g[:-1])
            # The same place twice is a repeated row, not an earlier copy.
            lead = np.concatenate(([0], np.flatnonzero(~same) + 1)) if len(order) else np.empty(0, np.int64)
            head = np.repeat(lead, np.diff(np.append(lead, len(order))))
            again[order] = (i != i[head]) | (s != s[head])
            stay = ~again
            shape = (end - first) | (anchor - first) << 16
            yield pa.RecordBatch.from_arrays([pa.array(x[stay]) for x in (gram, piece, ids, loc, shape)], ["bucket", "piece", "_id", "_loc", "shape"])
            # Neighbouring pieces that go are one span.
            a, b, d = first[again], end[again] + width - 1, doc[again]
            if len(a):
                new = np.flatnonzero(np.concatenate(([True], (a[1:] > b[:-1]) | (d[1:] != d[:-1]))))
                last = np.append(new[1:], len(a)) - 1
                ids, loc = ids[again][new], loc[again][new]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids ^ loc, np.zeros_like(ids), ids, loc, a[new] - b[last])], ["bucket", "piece", "_id", "_loc", "shape"])

    return run


def _whole(batches: Iterator[pa.RecordBatch], key: str = "bucket") -> Iterator[pa.Table]:
    """Batches sorted by ``key`` cut anew, so that the rows of a key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _settle(width: int):
    """Equal pieces go but for the first; firsts of grams with several pieces are asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            bucket, piece, ids, loc, shape = (table.column(c).to_numpy() for c in ("bucket", "piece", "_id", "_loc", "shape"))
            done = shape <= 0
            out = [(bucket[done], ids[done], loc[done], shape[done])]
            bucket, piece, ids, loc, shape = (x[~done] for x in (bucket, piece, ids, loc, shape))
            order = np.lexsort((loc, ids, piece, bucket))
            bucket, piece, ids, loc, shape = (x[order] for x in (bucket, piece, ids, loc, shape))
            if len(bucket):
                lead = np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (piece[1:] != piece[:-1])))
                at = np.flatnonzero(lead)
                head = np.repeat(at, np.diff(np.append(at, len(bucket))))
                again = (ids != ids[head]) | (loc != loc[head])
                out.append((bucket[again], ids[again], loc[again], -((shape[again] & 0xFFFF) + width - 1)))
                bucket, ids, loc, shape = (x[at] for x in (bucket, ids, loc, shape))
                _, own, n = np.unique(bucket, return_inverse=True, return_counts=True)
                many = n[own] > 1
                shape = shape | (n[own] > MAX_PIECES).astype(np.int64) << 32
                out.append(tuple(x[many] for x in (bucket, ids, loc, shape)))
            for rows in out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["bucket", "_id", "_loc", "shape"])

    return run


def _by_document(rows: DataFrame, values: list[str], to: str) -> DataFrame:
    """One row for each document: all its offsets, each followed by its ``values``, in one list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches, "_id"):
            ids, loc = table.column("_id").to_numpy(), table.column("_loc").to_numpy()
            high = loc >> 32
            first = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (high[1:] != high[:-1]))))
            flat = np.column_stack([loc & 0xFFFFFFFF, *(table.column(v).to_numpy() for v in values)])
            offsets = pa.array((np.append(first, len(ids)) * flat.shape[1]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(high[first]), lists], ["_id", "_hash", to])

    ordered = rows.repartition("_id").sortWithinPartitions("_id", "_loc")
    return ordered.mapInArrow(run, f"_id long, _hash long, {to} array<long>")


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def _contexts(width: int):
    """The bytes of the pieces asked for; what is settled passes through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("_id", pa.int64()), ("_loc", pa.int64()), ("shape", pa.int64()), ("context", pa.binary())])
        for batch in batches:
            rows: list[tuple] = []
            for doc, high, text, asked in zip(*(batch.column(c) for c in ("_id", "_hash", "text", "asked"))):
                doc, base = doc.as_py(), high.as_py() << 32
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                gone = []
                for at, shape, bucket in asked.values.to_numpy().reshape(-1, 3).tolist():
                    if shape <= 0:
                        gone.append((at, at - shape))
                    elif shape >> 32:
                        for k in range(at, at + (shape & 0xFFFF)):
                            digest = xxhash.xxh3_128_digest(data[k : k + width])
                            rows.append((int.from_bytes(digest[:8], "big", signed=True), doc, base + k, WINDOW, digest[8:]))
                    else:
                        rows.append((bucket, doc, base + at, shape, data[at : at + (shape & 0xFFFF) + width - 1]))
                rows += [(doc ^ a, doc, base + a, a - b, None) for a, b in _merged(gone)]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return run


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(suffixes: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Stack scan over sorted suffixes: (common prefix, first, last) of every interval with a prefix of ``least`` or more."""
    stack = [(0, 0)]
    for i in range(1, len(suffixes) + 1):
        common = common_prefix(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else -1
        first = i - 1
        while stack and stack[-1][0] > common:
            depth, first = stack.pop()
            if depth >= least and i - 1 > first:
                yield depth, first, i - 1
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], width: int) -> Iterator[tuple[int, int, list[int]]]:
    """(bytes to the left, bytes to the right, members) of all groups of at least ``width`` common bytes.

    ``rights`` are suffixes from a common gram on, ``lefts`` what comes before it, reversed.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    for right, first, last in intervals([rights[i] for i in order], 1):
        own = sorted(order[first : last + 1], key=lefts.__getitem__)
        for left, a, b in intervals([lefts[i] for i in own], width - right):
            yield left, right, own[a : b + 1]


def _later_windows(table: pa.Table, width: int) -> list[tuple[int, int, int]]:
    """Spans of the windows that equal an earlier one; their digests are cut into bucket and context."""
    bucket, ids, loc = (table.column(c).to_numpy() for c in ("bucket", "_id", "_loc"))
    if not len(bucket):
        return []
    rest = np.frombuffer(b"".join(table.column("context").to_pylist()), np.int64)
    order = np.lexsort((loc, ids, rest, bucket))
    bucket, rest, ids, loc = (x[order] for x in (bucket, rest, ids, loc))
    lead = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (rest[1:] != rest[:-1]))))
    head = np.repeat(lead, np.diff(np.append(lead, len(bucket))))
    later = (ids != ids[head]) | (loc != loc[head])
    return [(i, s, width) for i, s in zip(ids[later].tolist(), loc[later].tolist())]


def _repeats(width: int):
    """The spans that maximal repeats take from all but their first occurrence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            bucket, ids, loc, shape = (table.column(c).to_numpy() for c in ("bucket", "_id", "_loc", "shape"))
            gone = [(ids[k], loc[k], -shape[k]) for k in np.flatnonzero(shape <= 0)]
            single = shape == WINDOW
            gone += _later_windows(table.filter(pa.array(single)), width)
            table = table.filter(pa.array((shape > 0) & ~single))
            bucket, ids, loc, shape = (table.column(c).to_numpy() for c in ("bucket", "_id", "_loc", "shape"))
            context = table.column("context").to_pylist()
            starts = np.append(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))), len(bucket))
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                own = range(a, b)
                if len(own) < 2:
                    continue
                anchor = [int(shape[k] >> 16 & 0xFFFF) for k in own]
                place = [(int(ids[k]), int(loc[k]) + x) for k, x in zip(own, anchor)]
                lefts = [context[k][:x][::-1] for k, x in zip(own, anchor)]
                rights = [context[k][x:] for k, x in zip(own, anchor)]
                for left, right, members in maximal_repeats(lefts, rights, width):
                    first = min(place[m] for m in members)
                    gone += [(place[m][0], place[m][1] - left, left + right) for m in members if place[m] != first]
            if gone:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*gone)], ["_id", "_loc", "n"])

    return run


def remove_repeats(docs: DataFrame, width: int = 100, whole_characters: bool = False) -> DataFrame:
    """Adds ``kept`` (the bytes that stay), n_removed and n_spans to ``docs`` (doc_id, text and any others).

    With ``whole_characters``, a character that is only partly covered stays, so
    that ``kept`` is valid UTF-8.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    # Other columns are numbered while at work, so that no name clashes with a working column.
    own = [c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(docs.columns)]
    keyed = docs.toDF(*own).withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "_hash": F.expr("xxhash64(coalesce(text, '')) & 2147483647L")})
    placed = keyed.repartition("_id", "_hash")
    settled = (
        keyed.select("_id", "_hash", "text")
        .mapInArrow(_pieces(width), _PIECES)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_settle(width), _ASKED)
    )
    repeated = (
        placed.join(_by_document(settled, ["shape", "bucket"], "asked"), ["_id", "_hash"])
        .mapInArrow(_contexts(width), _CONTEXTS)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repeats(width), "_id long, _loc long, n long")
    )
    gone = _by_document(repeated, ["n"], "gone")
    names = docs.columns
    new = T.StructType.fromDDL("kept binary, n_removed long, n_spans long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("gone")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                parts, done, n_spans = [], 0, 0
                found = cuts.values.to_numpy().reshape(-1, 2).tolist() if cuts.is_valid else []
                for a, b in _merged([(at, at + n) for at, n in found]):
                    if whole_characters:
                        while a < b and data[a] & 0xC0 == 0x80:
                            a += 1
                        while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                            b -= 1
                    parts.append(data[done:a])
                    done, n_spans = b, n_spans + 1
                parts.append(data[done:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n_spans)
            columns = [batch.column(c) for c in own]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*names, *new.names])

    return placed.join(gone, ["_id", "_hash"], "left").mapInArrow(cut, T.StructType([*docs.schema.fields, *new.fields]))
