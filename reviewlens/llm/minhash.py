"""Near-duplicate texts by ProbMinHash over weighted word shingles.

A text's shingles are its runs of five words, weighted by how often each occurs.
Every shingle is a Poisson process whose rate is its weight: its arrivals fall
on random places of the signature, and each place keeps the shingle that came
first.  A text is done once no later arrival can win a place, which for most
shingles is after the first.  Two signatures agree in a place with the
probability Jaccard similarity of the two weighted sets.

Places are grouped into bands; texts that agree in a band are candidates, and a
pair is linked if its sets of shingles have a Jaccard similarity of at least the
threshold.  Equal texts are joined before all of this.

A passage that one text repeats far more often than another lowers their weighted
similarity, but not that of their sets.  So texts with repeated shingles also have
the bands of a second signature, in which all weights are 1.

Bands are searched by leaders before pairs: each text is compared with one leader
of each band that it shares.  The first round takes the same leader wherever it
can, which joins a group of any size with one comparison for each text; the next
draws another for texts that are still apart from it.

An exact pass then settles the bands that still hold several classes.  A band's texts
come together in one task, or in blocks of bounded size that meet pair by pair, and
are compared there as matrices of the shingles that they have in common.  What leaves
a task is one link for each class that it joins to another, never the pairs.  Texts
of a band's largest class are not compared with each other, and of several bands
with the same texts only one is looked at.

Defined cases: words are runs of letters and digits, in lower case; a text with
fewer than five words has them as its one shingle, and one without words has its
own hash; a null text is an empty one; null ids and repeated rows keep their
rows; ties between leaders are settled by hash, then by key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.shared import saved, whole_groups

_WORDS = re.compile(r"[^\W_]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)

#: Words that a worker remembers before it starts afresh.
MEMO_ENTRIES = 1 << 16

#: Rounds of comparisons with leaders before the exact pass.
LEADER_TURNS = 2

#: Texts whose signatures are worked out together.
CHUNK = 200

#: Texts of one band that are compared with each other at once, and shingles that are counted at once.
BLOCK, COLUMNS = 512, 4096


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return h


class Shingler:
    """Turns texts into hashes of their shingles of ``width`` words."""

    def __init__(self, width: int):
        self.width = width
        self.hashes = _Hashes()

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.hashes) > MEMO_ENTRIES:
            self.hashes.clear()
        words = _WORDS.findall((text or "").lower()) or [f" {text or ''}"]
        h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(h))
        out = np.zeros(len(h) - width + 1, np.uint64)
        for k in range(width):
            out = _mix(out + _ODD) + h[k : k + len(out)]
        return _mix(out)


def signatures(shingles: list[np.ndarray], places: int) -> np.ndarray:
    """ProbMinHash signatures of several texts: for each place, the shingle that arrived first."""
    sets = [np.unique(s, return_counts=True) for s in shingles]
    element = np.concatenate([s for s, _ in sets])
    rate = np.concatenate([n for _, n in sets]).astype(np.float64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    first = np.full(len(sets) * places, np.inf)
    winner = np.zeros(len(sets) * places, np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = _mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate
        place = owner * places + (_mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = element[won]
        # Arrivals only get later: who is behind the last place's first arrival is out.
        texts, own = np.unique(owner, return_inverse=True)
        alive = time < first.reshape(-1, places)[texts].max(axis=1)[own]
        element, rate, owner, time = element[alive], rate[alive], owner[alive], time[alive]
    return winner.reshape(-1, places)


def band_keys(signed: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each signature; equal values in different bands differ."""
    parts = signed.reshape(len(signed), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]) * _ODD
    for k in range(parts.shape[2]):
        key = _mix(key + parts[:, :, k])
    return key.view(np.int64)


def _all_bands(shingles: list[np.ndarray], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all texts' bands end to end, weighted and with all weights 1, and how many each text has."""
    keys = band_keys(signatures(shingles, bands * rows), bands)
    sets = [np.unique(s) for s in shingles]
    again = np.flatnonzero([len(a) < len(b) for a, b in zip(sets, shingles)])
    plain = keys.copy()
    if len(again):
        plain[again] = band_keys(signatures([sets[i] for i in again], bands * rows), bands)
    # Where both signatures agree in a band, one key is enough.
    own = np.concatenate((np.ones(keys.shape, bool), plain != keys), axis=1)
    return np.concatenate((keys, plain), axis=1)[own], own.sum(axis=1)


def _banded(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, node (a digest of the text) and the keys of its bands."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("node binary, bands array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                keys, counts = _all_bands([shingle(t.as_py()) for t in part.column("text")], bands, rows)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(keys))], schema.names
                )

    return docs.mapInArrow(run, schema)


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """node and the sorted 32-bit hashes of the text's distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                sets = [np.unique(shingle(t.as_py()).astype(np.uint32)).view(np.int32) for t in part.column("text")]
                offsets = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node binary, shingles array<int>")


def components(links: DataFrame) -> DataFrame:
    """node and root for every end of ``links`` (a, b): the least node that links lead to.

    Roots spread along the links until none moves.  Links lead to leaders, so few
    rounds are needed.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        reached = both.join(roots, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root", F.lit(None).cast("binary").alias("own"))
        spread = reached.union(roots.select("node", "root", F.col("root").alias("own"))).groupBy("node").agg(F.min("root").alias("root"), F.min("own").alias("own"))
        new = saved(spread.select("node", "root", (F.col("root") != F.col("own")).alias("moved")), "roots")
        roots = new.select("node", "root")
        if new.where("moved").isEmpty():
            return roots


def _led(rooted: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of texts and the leaders of their bands, where they are in different classes."""
    text = F.struct("node", "root")
    leader = F.min(text) if turn == 0 else F.min_by(text, F.struct(F.xxhash64("node", "key", F.lit(turn)), "node"))
    led = rooted.join(rooted.groupBy("key").agg(leader.alias("leader")), "key").where("root <> leader.root")
    return led.select(F.least(text, "leader").alias("a"), F.greatest(text, "leader").alias("b")).distinct()


def _units(rooted: DataFrame) -> DataFrame:
    """Texts of bands that hold several classes, dealt into units of bounded size.

    ``left`` texts of a unit are to be compared with its ``right`` ones.  In a band of
    more than ``BLOCK`` texts, those outside its largest class are the left ones.
    """
    classes = rooted.groupBy("key", "root").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("mark"))
    bands = classes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("major"), F.sum("n").alias("n"), F.max("n").alias("most"), F.bit_xor("mark").alias("mark")).where("n > most")
    bands = bands.groupBy("n", "mark").agg(F.min(F.struct("key", "major", "most")).alias("band")).select("band.key", "band.major", "n", F.expr("n - band.most AS others"))
    right = "transform(sequence(0, int((others - 1) div {b})), i -> struct(i AS i, int(pmod(place, 1 + (n - 1) div {b})) AS j, false AS left, true AS right))"
    left = "transform(sequence(0, int((n - 1) div {b})), j -> struct(int(pmod(place, 1 + (others - 1) div {b})) AS i, j AS j, true AS left, false AS right))"
    units = f"CASE WHEN n <= {BLOCK} THEN array(struct(0 AS i, 0 AS j, true AS left, true AS right)) WHEN root = major THEN {right} ELSE concat({right}, {left}) END".format(b=BLOCK)
    dealt = rooted.join(bands, "key").withColumn("place", F.xxhash64("node", F.lit(0))).withColumn("at", F.explode(F.expr(units)))
    return dealt.select(F.xxhash64("key", "at.i", "at.j").alias("unit"), "node", "root", "at.left", "at.right")


def near_classes(sets: list[np.ndarray], roots: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of texts, one for each class that ``left`` and ``right`` texts of enough similarity join to another."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    shared = common[column]
    owner, column = owner[shared], (np.cumsum(common) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(left), np.flatnonzero(right)
    both = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        both += held[left] @ held[right].T
    near = (both >= threshold * (sizes[left][:, None] + sizes[right] - both)) & (roots[left][:, None] != roots[right])
    a, b = np.nonzero(near)
    # One pair is enough for two classes, and no more are needed than join all of them.
    _, first = np.unique(np.stack((roots[left[a]], roots[right[b]])), axis=1, return_index=True)
    joined, out = {}, []
    for x, y in zip(left[a[first]].tolist(), right[b[first]].tolist()):
        ends = []
        for root in (roots[x], roots[y]):
            while joined.get(root, root) != root:
                root = joined[root]
            ends.append(root)
        if ends[0] != ends[1]:
            joined[ends[0]] = ends[1]
            out.append((x, y))
    return out


def _apart(rooted: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (root_a, root_b) between all classes that have near texts in a common band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit = table.column("unit").to_numpy()
            edges = [*np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1]))).tolist(), len(unit)]
            names = table.column("root").combine_chunks().dictionary_encode()
            root, left, right = names.indices.to_numpy(), *(table.column(c).to_numpy() for c in ("left", "right"))
            held = [s.values.to_numpy() for s in table.column("shingles")]
            found = [(root[a + x], root[a + y]) for a, b in zip(edges, edges[1:]) for x, y in near_classes(held[a:b], root[a:b], left[a:b], right[a:b], threshold)]
            if found:
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(ends)) for ends in zip(*found)], ["root_a", "root_b"])

    units = _units(rooted).join(sets, "node").drop("node").repartition("unit").sortWithinPartitions("unit")
    return saved(units.mapInArrow(run, "root_a binary, root_b binary").distinct(), "near")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The classes (root_a, root_b) of the pairs whose sets reach ``threshold``."""
    flat = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    sizes = flat.join(left, "a").join(right, "b").withColumns({"n": F.expr("size(of_a) + size(of_b)"), "both": F.expr("size(array_intersect(of_a, of_b))")})
    return saved(sizes.where(f"both >= {threshold}D * (n - both)").select("root_a", "root_b").distinct(), "near")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 20, rows: int = 4) -> DataFrame:
    """doc_id and class_id for every row of ``docs`` (doc_id, text).

    A class holds the documents that links of at least ``threshold`` join, directly
    or over others, and is named by its smallest doc_id.
    """
    keyed = docs.select("doc_id", "text", F.expr("unhex(md5(coalesce(text, ''))) AS node"))
    signed = saved(_banded(keyed, width, bands, rows), "bands")
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    members = texts.select("node", "first_id", F.explode("bands").alias("key"))
    crowded = members.groupBy("key").count().where("count > 1").select("key")
    members = saved(members.join(crowded, "key"), "members")
    wanted = members.select("node", F.col("first_id").alias("doc_id")).distinct()
    one_each = keyed.join(wanted.withColumnRenamed("node", "wanted"), F.col("node").eqNullSafe(F.col("wanted")) & keyed["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = saved(_shingle_sets(one_each, width).dropDuplicates(["node"]), "shingles")
    members = members.select("key", "node")

    roots = members.select("node", F.col("node").alias("root")).distinct()
    for turn in range(LEADER_TURNS + 1):
        rooted = members.join(roots, "node")
        new = _verified(_led(rooted, turn), sets, threshold) if turn < LEADER_TURNS else _apart(rooted, sets, threshold)
        if not new.isEmpty():
            # Only classes that new links touch can change their root.
            joined = components(new.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
            roots = saved(roots.join(joined, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")), "classes")
    rooted = signed.select("doc_id", "node").join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(names, "root").select("doc_id", "class_id")
