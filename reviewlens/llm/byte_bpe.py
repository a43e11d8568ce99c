"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern.  The first
tier resolves a pre-token that is itself a vocabulary entry with a minimal
perfect hash: one displacement, one slot, one comparison.  Only the rest goes
to the second tier, a heap of mergeable pairs over a linked list of bytes.
Both tiers run inside the scan's own tasks, so encoding needs no shuffle.

Null texts encode to an empty list, and null or empty lists decode to no
bytes.  Rows are mapped one to one: repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Split pattern of the 50k rank files: contractions, then letters, numbers or
# other signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens that a worker remembers before it starts afresh.
MEMO_ENTRIES = 1 << 19


class PerfectHash:
    """A minimal perfect hash from distinct byte strings to their positions.

    Keys fall into buckets by one hash; each bucket, largest first, gets a seed
    that sends all its keys to free slots.  A bucket of one key names its slot.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.buckets = max(1, n // 2)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(i)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        free = None
        for b in order:
            own = members[b]
            if not own:
                break
            if len(own) == 1:
                if free is None:
                    free = [s for s in range(n) if self.keys[s] is None]
                slots = [free.pop()]
                self.seeds[b] = -slots[0] - 1
            else:
                seed = 1
                while True:
                    slots = [xxhash.xxh3_64_intdigest(keys[i], seed) % n for i in own]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[b] = seed
            for i, s in zip(own, slots):
                self.keys[s], self.values[s] = keys[i], i

    def get(self, key: bytes) -> int | None:
        """The key's position, or None for a string that is not a key."""
        if not self.keys:
            return None
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.buckets]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.keys)
        return self.values[slot] if self.keys[slot] == key else None


def merge_pairs(word: bytes | str, rank: Callable[[bytes | str], float | None]) -> list[int]:
    """Ends of the symbols left after merging ``word``, best pair first, leftmost on ties.

    ``rank`` gives the priority of a merged symbol (lowest first), or None
    where the pair must not merge.  Symbols are a linked list of start offsets;
    a heap entry is stale once one of its two symbols has changed.
    """
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, j, k = heapq.heappop(heap)
        if after[i] != j or after[j] != k:
            continue
        after[i], after[j] = k, -1
        if k < n:
            before[k] = i
            if (r := rank(word[i : after[k]])) is not None:
                heapq.heappush(heap, (r, i, k, after[k]))
        h = before[i]
        if h >= 0 and (r := rank(word[h:k])) is not None:
            heapq.heappush(heap, (r, h, i, k))
    ends, i = [], 0
    while i < n:
        i = after[i]
        ends.append(i)
    return ends


class Memo(dict):
    """Token ids of the pre-tokens seen so far."""

    def __init__(self, words: PerfectHash):
        super().__init__()
        self.words = words
        self.ranks = dict(zip(words.keys, words.values))

    def __missing__(self, word: str) -> tuple[int, ...]:
        raw = word.encode("utf-8", "surrogatepass")
        whole = self.words.get(raw)
        if whole is not None:
            ids: tuple[int, ...] = (whole,)
        else:
            ends = merge_pairs(raw, self.ranks.get)
            ids = tuple(self.ranks.get(raw[a:b]) for a, b in zip([0, *ends], ends))
            if None in ids:
                raise ValueError(f"the vocabulary lacks a byte of {word[:40]!r}")
        self[word] = ids
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary; a token's rank is its id."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.pattern = pattern
        self.words = PerfectHash(tokens)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Reads a rank file: one base64 token and its rank per line, ranks gapless from 0."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        tokens = [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]
        if [int(r) for _, r in sorted(pairs, key=lambda p: int(p[1]))] != list(range(len(tokens))):
            raise ValueError(f"ranks of {path} are not gapless from 0")
        return cls(tokens, pattern)

    def encoder(self) -> Callable[[str | None], list[int]]:
        split, memo = regex.compile(self.pattern).findall, Memo(self.words)

        def encode(text: str | None) -> list[int]:
            if len(memo) > MEMO_ENTRIES:
                memo.clear()
            return list(chain.from_iterable(map(memo.__getitem__, split(text or ""))))

        return encode

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _ragged(lists: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *lists]), kind))


def encode(docs: DataFrame, bpe: ByteBpe, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Adds the token ids of column ``text`` as array<int> column ``to``, replacing one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = shared.value.encoder()
        for batch in batches:
            ids = [np.array(ids_of(x.as_py()), np.int32) for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, _ragged(ids, pa.int32())], [*batch.schema.names, to])

    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, bpe: ByteBpe, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Adds the bytes that column ``ids`` stands for as binary column ``to``.

    Bytes, not text: a list cut inside a character need not be valid UTF-8.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = shared.value.decode
        for batch in batches:
            raw = pa.array([bytes_of(x.as_py() or ()) for x in batch.column(ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, to])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(to, T.BinaryType())]))
