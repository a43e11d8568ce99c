"""Removal of word sequences that stand in several places, found through FM-indexes.

Unlike a pass that keeps the first occurrence, every occurrence goes: what stands in
many places (boilerplate, licences, menus) is of no use to training in any of them.

An index of the whole corpus would have to be searched by every document, so the
corpus is cut into shards by content, such that equal windows meet in one shard:

1. In each window of ``width`` words, the short gram with the least hash is its
   anchor.  A run of windows with one anchor is a piece.  Pieces that equal another
   one are settled by their hashes, and grams that stand in one piece only hold no
   repeated window; both need no index.
2. The other pieces are brought together by gram, each once with its words, and every
   shard is indexed: its suffixes are sorted, and the words before them stand in a
   wavelet matrix of packed bits.
3. The pieces are streamed through the index of their shard by backward search.  It
   gives their matching statistics: the longest run of words up to each place that
   the shard holds twice.  Runs of ``width`` words or more are reported.
4. A gram in more than ``MAX_PIECES`` different pieces, such as the edge of a passage
   that many documents share, has its windows dealt out by their own hashes instead,
   so no shard grows with the corpus.

Defined cases: words are separated by ASCII white space.  A null text has no words and
is kept as an empty one.  Rows that are equal in id and text are one place, so neither
is the other's copy; rows that share just an id are different documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.shared import saved, whole_groups

#: Words of an anchor: a power of two.
GRAM = 8

#: Different pieces of one gram that are indexed together; beyond, their windows are dealt out one by one.
MAX_PIECES = 64

#: Words whose anchors are sought together, and words that a worker remembers before it starts afresh.
STEP, MEMO_ENTRIES = 1 << 16, 1 << 17

_LOW, _HIGH = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# "state" tells pieces that are settled in their task (2) from the first of several equal ones there (1) and the rest (0).
_PIECES = "gram long, piece long, doc_key long, text_key long, at int, windows int, state int"
_CONTEXTS = "gram long, piece long, doc_key long, text_key long, at int, windows int, words binary"
_SPANS = "doc_key long, text_key long, at int, n int"


class Words(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: bytes | None) -> np.ndarray:
        if len(self) > MEMO_ENTRIES:
            self.clear()
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def anchored(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram, first window and number of windows of every piece of a text."""
    grams, firsts = [], []
    span = width - GRAM + 1
    for at in range(0, len(words) - width + 1, STEP):
        h = words[at : at + STEP + width - 1]
        size = 1
        for factor in _FACTORS[: GRAM.bit_length() - 1]:
            h = h[:-size] * factor + h[size:]
            h = h ^ (h >> np.uint64(31))
            size *= 2
        # The place in the low bits makes the least one the leftmost of equal grams.
        least, size = (h * _FACTORS[0] & _HIGH) | np.arange(len(h), dtype=np.uint64), 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        place = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        grams.append(h[place[first]])
        firsts.append(first + at)
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.concatenate(firsts)
    return np.concatenate(grams).view(np.int64), first, np.diff(np.append(first, len(words) - width + 1))


def _pieces(width: int):
    """The pieces of all texts; of those that are equal in a batch, the first stands for the others."""
    names = T.StructType.fromDDL(_PIECES).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            parts = []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = known.of(text.as_py())
                gram, first, windows = anchored(words, width)
                data = memoryview(words).cast("B")
                ends = 8 * (first + windows + width - 1)
                piece = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip((8 * first).tolist(), ends.tolist())], np.uint64)
                parts.append((gram, piece.view(np.int64), np.full(len(gram), i), first, windows))
            if not parts:
                continue
            gram, piece, row, first, windows = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((piece, gram))
            gram, piece, row, first, windows = (x[order] for x in (gram, piece, row, first, windows))
            doc, text = batch.column("doc_key").to_numpy()[row], batch.column("text_key").to_numpy()[row]
            lead = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1])))) if len(gram) else np.empty(0, np.int64)
            head = np.repeat(lead, np.diff(np.append(lead, len(gram))))
            other = (doc != doc[head]) | (text != text[head]) | (first != first[head])
            state = 2 * other.astype(np.int32)
            state[head[other]] = 1
            # Settled pieces meet no others, so they are dealt out by place.
            piece = np.where(other, doc ^ first, piece)
            gram = np.where(other, text, gram)
            columns = [gram, piece, doc, text, first.astype(np.int32), windows.astype(np.int32), state]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def _contexts(width: int):
    """The words of the pieces asked for, or the hashes of their windows where a gram is crowded."""
    names = T.StructType.fromDDL(_CONTEXTS).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()]
        for batch in batches:
            rows: list[tuple] = []
            for doc, key, text, asked in zip(*(batch.column(c) for c in ("doc_key", "text_key")), batch.column("row").field("text"), batch.column("asked")):
                doc, key, data = doc.as_py(), key.as_py(), memoryview(known.of(text.cast(pa.binary()).as_py())).cast("B")
                for piece in asked.as_py():
                    at, windows = piece["at"], piece["windows"]
                    if piece["crowded"]:
                        for k in range(at, at + windows):
                            digest = xxhash.xxh3_128_digest(data[8 * k : 8 * (k + width)])
                            rows.append((*np.frombuffer(digest, np.int64).tolist(), doc, key, k, 1, None))
                    else:
                        rows.append((piece["gram"], int(piece["often"]), doc, key, at, windows, bytes(data[8 * at : 8 * (at + windows + width - 1)])))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


class FmIndex:
    """A full-text index of numbered words; number 0 ends a piece and is never matched."""

    def __init__(self, text: np.ndarray, longest: int):
        n = len(text)
        ends = text == 0
        # Each end differs from all others, so suffixes are compared within their piece.
        rank = np.where(ends, np.cumsum(ends), text + ends.sum())
        step = 1
        while step <= longest:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:]
            key = rank * (rank.max() + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
            rank[order] = np.cumsum(new)
            if new.all():
                break
            step *= 2
        before = text[np.argsort(rank, kind="stable") - 1]
        self.size = n
        counts = np.bincount(text)
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(int(text.max()).bit_length())):
            bit = (before >> level & 1).astype(bool)
            packed = np.zeros((n // 64 + 1) * 8, np.uint8)
            packed[: (n + 7) // 8] = np.packbits(bit, bitorder="little")
            bits = packed.view(np.uint64)
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]))
            self.levels.append((bits, ones, int(n - bit.sum())))
            before = np.concatenate((before[~bit], before[bit]))
        words = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self._down(words, np.zeros(len(counts), np.int64))

    def _down(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``word`` before ``place`` ends up in the lowest level of the wavelet matrix."""
        for level, (bits, ones, zeros) in zip(reversed(range(len(self.levels))), self.levels):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            one = ones[block] + np.bitwise_count(bits[block] & below)
            place = np.where(word >> level & 1, zeros + one, place - one)
        return place

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``word`` and go on as those from ``low`` to ``high`` do."""
        both = self.shift[word] + self._down(word, np.stack((low, high)))
        return both[0], both[1]


def repeated_runs(pieces: list[np.ndarray], asked: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Piece, start and length of runs of ``width`` words or more that ``pieces`` hold twice, for the pieces ``asked``.

    Each run is the longest one up to its last word.
    """
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(sizes.sum() + len(pieces), np.int64)
    own = np.ones(len(text), bool)
    own[starts + sizes] = False
    text[own] = np.unique(np.concatenate(pieces), return_inverse=True)[1] + 1
    index = FmIndex(text, int(sizes.max()) + 1)
    piece, start = asked, starts[asked]
    # ``last`` is the last word of the current run and ``at`` the next word to its left.
    last = at = sizes[asked] - 1
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), index.size)
    while len(piece):
        new_low, new_high = index.extend(text[start + at], low, high)
        twice = new_high - new_low > 1
        low, high = np.where(twice, new_low, low), np.where(twice, new_high, high)
        at = at - twice
        # A run ends at a word that makes it unique, or where its piece begins.
        ended = ~twice | (at < 0)
        found = ended & (last - at >= width)
        if found.any():
            yield piece[found], at[found] + 1, (last - at)[found]
        # Left are windows that end earlier and hold the word that ended the run.
        last = np.where(ended, np.minimum(last - 1, at + width - 1), last)
        at, low, high = np.where(ended, last, at), np.where(ended, 0, low), np.where(ended, index.size, high)
        left = last >= width - 1
        if not left.all():
            piece, start, last, at, low, high = (x[left] for x in (piece, start, last, at, low, high))


def _search(width: int):
    """The spans of words in shards (rows sorted by gram) that also stand elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            doc, text, at, windows = (table.column(c).to_numpy() for c in ("doc_key", "text_key", "at", "windows"))
            gram, piece = table.column("gram").to_numpy(), table.column("piece").to_numpy()
            single = table.column("words").is_null().to_numpy()
            found = []
            own = np.flatnonzero(single)
            if len(own):
                own = own[np.lexsort((piece[own], gram[own]))]
                same = (gram[own][1:] == gram[own][:-1]) & (piece[own][1:] == piece[own][:-1])
                own = own[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
                found.append((own, at[own], np.full(len(own), width)))
            own = np.flatnonzero(~single)
            if len(own):
                words = [np.frombuffer(w.as_buffer(), np.uint64) for w in table.column("words").filter(pa.array(~single))]
                # Pieces that equal another one are gone already; others are still compared with them.
                for which, first, n in repeated_runs(words, np.flatnonzero(piece[own] == 0), width):
                    found.append((own[which], at[own[which]] + first, n))
            for which, first, n in found:
                columns = [doc[which], text[which], first.astype(np.int32), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_key", "text_key", "at", "n"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the words of all ``spans`` out of the texts."""
    for batch in batches:
        kept, sizes, removed = [], [], []
        for text, spans in zip(batch.column("row").field("text").cast(pa.binary()), batch.column("spans")):
            words = (text.as_py() or b"").split()
            stay = np.ones(len(words) + 1, np.int64)
            if spans.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                at, n = (spans.values.field(f).to_numpy().astype(np.int64) for f in ("at", "n"))
                np.add.at(change, at, 1)
                np.add.at(change, at + n, -1)
                stay = np.cumsum(change) == 0
                words = [w for w, own in zip(words, stay.tolist()) if own]
            kept.append(b" ".join(words))
            sizes.append(len(stay) - 1)
            removed.append(len(stay) - 1 - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["row", "kept", "n_words", "n_removed"],
        )


def remove_shared_words(docs: DataFrame, width: int = 35) -> DataFrame:
    """Adds ``kept`` (the words that stay, joined by spaces), n_words and n_removed to ``docs`` (doc_id, text and any others).

    A word goes if a window of ``width`` words that covers it also starts anywhere else.
    """
    docs = docs.drop("kept", "n_words", "n_removed")
    # The input's columns travel in one, so none can clash with those made here.
    placed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_key"), F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    place = ["doc_key", "text_key"]
    equal = Window.partitionBy("gram", "piece").orderBy(*place, "at")
    elsewhere = F.lag("at").over(equal).isNotNull() | F.lead("at").over(equal).isNotNull()
    pieces = placed.select(*place, "row.text").mapInArrow(_pieces(width), _PIECES).withColumns({"lead": F.lag("at").over(equal).isNull() & (F.col("state") < 2), "often": elsewhere | (F.col("state") > 0)})
    pieces = saved(pieces.select("gram", *place, "at", "windows", "lead", "often"), "pieces")
    leads = pieces.where("lead")
    shared = leads.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    asked = leads.join(shared, "gram").groupBy(*place).agg(F.collect_list(F.struct("gram", "at", "windows", "often", (F.col("n") > MAX_PIECES).alias("crowded"))).alias("asked"))
    # Both joins take whole rows, so that they share one shuffle of the documents.
    dealt = placed.repartition(*place)
    searched = (
        dealt.join(asked, place).select(*place, "row", "asked").mapInArrow(_contexts(width), _CONTEXTS).repartition("gram").sortWithinPartitions("gram").mapInArrow(_search(width), _SPANS)
    )
    known = pieces.where("often").select(*place, "at", (F.col("windows") + width - 1).alias("n"))
    spans = known.unionByName(searched).groupBy(*place).agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    schema = T.StructType([T.StructField("row", docs.select(F.struct("*").alias("row")).schema["row"].dataType), *T.StructType.fromDDL("kept string, n_words long, n_removed long")])
    cut = dealt.join(spans, place, "left").select(*place, "row", "spans").mapInArrow(_cut, schema)
    return cut.select("row.*", "kept", "n_words", "n_removed")
