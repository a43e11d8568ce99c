"""Token counts under a SentencePiece BPE model, by rank-synchronous array merging.

Texts are cut before each run of spaces, where no piece of the vocabulary
reaches across.  The distinct pre-tokens of a batch lie end to end in one
ragged numpy array of symbols.  Each pass merges, in every pre-token at once,
its own best-ranked pair (the leftmost on ties); what is left when no pair can
merge is counted.  A character outside the vocabulary counts one token for
each of its UTF-8 bytes.

Counts are added to each row by the scan's own tasks, without a shuffle.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlens.llm.byte_bpe import merge_pairs

SPACE = "▁"

#: Pre-tokens that a worker remembers before it starts afresh.
MEMO_ENTRIES = 1 << 19

#: Characters of text whose pre-tokens are held at once.
CHUNK_CHARS = 1 << 20

#: A longer pre-token would need a pass for each of its merges; it takes a heap instead.
LONG_CHARS = 256

NO_PAIR = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if (
            spec.trainer_spec.model_type != proto.TrainerSpec.BPE
            or not spec.trainer_spec.byte_fallback
            or spec.normalizer_spec.precompiled_charsmap
            or spec.normalizer_spec.remove_extra_whitespaces
        ):
            raise ValueError("only BPE models with byte fallback and no text normalisation are supported")
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        pieces = {p.piece: p.score for p in spec.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of the model reaches across a space")
        order = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.rank = {piece: order[score] for piece, score in pieces.items()}
        self._tables()

    def _tables(self) -> None:
        """Symbols by code point, and merges by pair of symbols."""
        symbol = {piece: i for i, piece in enumerate(self.rank)}
        n = len(symbol)
        self.width = n + 5
        self.weight = np.ones(self.width, np.int64)
        self.weight[n + 1 :] = [1, 2, 3, 4]
        self.of_char = np.full(0x110000, n + 4, np.int64)
        self.of_char[:0x10000], self.of_char[:0x800], self.of_char[:0x80] = n + 3, n + 2, n + 1
        for piece, i in symbol.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        merges = sorted(
            (symbol[piece[:k]] * self.width + symbol[piece[k:]], rank, symbol[piece])
            for piece, rank in self.rank.items()
            for k in range(1, len(piece))
            if piece[:k] in symbol and piece[k:] in symbol
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of the merge of each pair, -1 where there is none."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, at, -1)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token; none of them is empty."""
        total = np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        for i in np.flatnonzero(sizes > LONG_CHARS):
            total[i] = self._count_long(words[i])
        ids = np.flatnonzero(sizes <= LONG_CHARS)
        chars = np.frombuffer("".join([words[i] for i in ids]).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, sizes = self.of_char[chars], sizes[ids]
        ends = np.cumsum(sizes)
        merge = np.full(len(symbols), -1, np.int64)
        if len(symbols) > 1:
            merge[:-1] = self._pair(symbols[:-1], symbols[1:])
            merge[ends - 1] = -1
        while len(ids):
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            # The low 32 bits hold the place, so that the least is the leftmost.
            ranked = np.where(merge >= 0, self.ranks[merge] << 32 | np.arange(len(merge)), NO_PAIR)
            best = np.minimum.reduceat(ranked, starts)
            done = best == NO_PAIR
            if done.any():
                total[ids[done]] = np.add.reduceat(self.weight[symbols], starts)[done]
                alive = np.repeat(~done, sizes)
                place = np.cumsum(alive) - 1
                symbols, merge = symbols[alive], merge[alive]
                ids, sizes, best = ids[~done], sizes[~done], best[~done]
                at = place[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(ids):
                break
            symbols[at] = self.merged[merge[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            ends = np.cumsum(sizes)
            is_last = at + 2 == ends
            symbols, merge = symbols[keep], merge[keep]
            at = at - np.arange(len(at))
            sizes = sizes - 1
            starts = np.cumsum(sizes) - sizes
            merge[at] = -1
            inner = at[~is_last]
            merge[inner] = self._pair(symbols[inner], symbols[inner + 1])
            inner = at[at > starts]
            merge[inner - 1] = self._pair(symbols[inner - 1], symbols[inner])
        return total

    def _count_long(self, word: str) -> int:
        ends = merge_pairs(word, self.rank.get)
        parts = (word[a:b] for a, b in zip([0, *ends], ends))
        return sum(1 if p in self.rank else len(p.encode("utf-8", "surrogatepass")) for p in parts)

    def counter(self):
        """A function from texts to their token counts, which remembers pre-tokens."""
        split, memo = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall, {}

        def run(texts: list[str]) -> list[int]:
            if len(memo) > MEMO_ENTRIES:
                memo.clear()
            words = [split(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
            new = list(set().union(*words) - memo.keys())
            if new:
                memo.update(zip(new, self.count(new).tolist()))
            return [sum(map(memo.__getitem__, w)) for w in words]

        return run


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of column ``text`` as long column ``to``, replacing one of that name.

    No begin, end or other special token is added, and names of special tokens
    inside a text are ordinary characters.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(f.read()))
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            texts = [x or "" for x in batch.column(text).to_pylist()]
            counts = [n for chunk in _chunks(texts) for n in count(chunk)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, to])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(to, T.LongType())]))
