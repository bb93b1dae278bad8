"""Token counts by rank-synchronous merging of ragged arrays.

Counting tokens needs no token strings. The distinct segments of a batch are
laid end to end in one integer array of symbols. In each round every segment
merges its own best-ranked pair, the leftmost if there are several, all in a
few array operations; segments without a pair left leave the array. What
survives is counted, characters outside the vocabulary as their bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.memory import release
from lapsewatch.llm.pieces import NORMAL, PieceModel, default_model, segments
from lapsewatch.llm.store import documents

TOKEN_LIMIT = 4096
# A segment takes as many rounds as it has merges, so longer ones merge through a heap instead.
LONG_SEGMENT = 256
_CACHED_SEGMENTS = 300_000
_TEXTS_AT_ONCE = 256
_NEVER = 1 << 32


class PieceCounter:
    """Counts the tokens of texts under a BPE model with byte fallback."""

    def __init__(self, model: PieceModel) -> None:
        if not model.splits_at_words:
            raise ValueError("needs a byte-fallback BPE model without text normalisation whose pieces do not cross words")
        pieces = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == NORMAL}
        # Characters found only inside longer pieces take part in merges but are spelt in bytes if left over.
        inner = sorted({c for p in pieces for c in p} - pieces.keys())
        symbols = pieces | {c: len(model.pieces) + i for i, c in enumerate(inner)}
        self.n_pieces, self.width = len(model.pieces), len(model.pieces) + len(inner)
        self.of_char = np.full(0x110000, -1, np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        # Equal scores share a rank: among them the leftmost pair goes first.
        rank_of = {s: r for r, s in enumerate(sorted({model.scores[i] for i in pieces.values()}, reverse=True))}
        pairs = sorted(
            (symbols[p[:cut]] * self.width + symbols[p[cut:]], rank_of[model.scores[i]], i)
            for p, i in pieces.items()
            for cut in range(1, len(p))
            if p[:cut] in symbols and p[cut:] in symbols
        )
        self.keys, self.ranks, self.merged = np.array([(-2, _NEVER, -1), *pairs], np.int64).T.copy()
        self.cache: dict[str, int] = {}

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that never merge rank last."""
        key = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.keys, key, side="right") - 1
        at[self.keys[at] != key] = 0
        return self.ranks[at], self.merged[at]

    def _count_long(self, symbols: np.ndarray, size: np.ndarray) -> int:
        """The same merges in the same order for one long segment."""
        own: list[int | None] = symbols.tolist()
        tokens, end = size.tolist(), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks, merged = self._lookup(symbols[:-1], symbols[1:])
        heap = [(r, i, own[i], own[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist())) if r < _NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, symbol = heapq.heappop(heap)
            j = after[i]
            if own[i] != left or j >= end or own[j] != right:
                continue
            own[i], own[j], tokens[i], tokens[j], after[i] = symbol, None, 1, 0, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end:
                    r, m = self._lookup(np.array([own[a]]), np.array([own[b]]))
                    if r[0] < _NEVER:
                        heapq.heappush(heap, (int(r[0]), a, own[a], own[b], int(m[0])))
        return sum(tokens)

    def count_segments(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty segment."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.of_char[points]
        # Tokens a symbol counts for as it stands: one, or its UTF-8 bytes where it is no piece.
        size = np.where((symbols >= 0) & (symbols < self.n_pieces), 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        seq = np.repeat(np.arange(len(words)), lengths)
        counts = np.zeros(len(words), np.int64)
        starts = np.cumsum(lengths) - lengths
        for w in np.flatnonzero(lengths > LONG_SEGMENT).tolist():
            part = slice(starts[w], starts[w] + lengths[w])
            counts[w] = self._count_long(symbols[part], size[part])
        short = lengths[seq] <= LONG_SEGMENT
        symbols, seq, size = symbols[short], seq[short], size[short]
        if not len(symbols):
            return counts
        # rank[i] and merged[i] tell of the pair that starts at i.
        rank, merged = (np.append(x, _NEVER) for x in self._lookup(symbols[:-1], symbols[1:]))
        rank[:-1][seq[:-1] != seq[1:]] = _NEVER
        while len(symbols):
            first = np.flatnonzero(np.append(True, seq[1:] != seq[:-1]))
            best = np.minimum.reduceat(rank * len(rank) + np.arange(len(rank)), first)
            merging = best // len(rank) < _NEVER
            done = ~np.repeat(merging, np.diff(np.append(first, len(seq))))
            counts += np.bincount(seq[done], weights=size[done], minlength=len(words)).astype(np.int64)
            at = best[merging] % len(rank)
            symbols[at], size[at] = merged[at], 1
            keep = ~done
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, seq, size, rank, merged = symbols[keep], seq[keep], size[keep], rank[keep], merged[keep]
            # Only pairs that a merged symbol is part of have changed.
            pair = np.concatenate([at, at[(at > 0)] - 1])
            after = np.minimum(pair + 1, len(symbols) - 1)
            rank[pair], merged[pair] = self._lookup(symbols[pair], symbols[after])
            rank[pair[(seq[pair] != seq[after]) | (pair == after)]] = _NEVER
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none.

        Segments seen before are not merged again. The cache is emptied when
        full and never affects a count.
        """
        split = [segments(t) for t in texts]
        if len(self.cache) > _CACHED_SEGMENTS:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache))
        at = 0
        while at < len(new):
            chunk, chars = at, 0
            while at < len(new) and (at == chunk or chars + len(new[at]) < 1 << 20):
                chars, at = chars + len(new[at]), at + 1
            self.cache.update(zip(new[chunk:at], self.count_segments(new[chunk:at]).tolist()))
        return [sum(map(self.cache.__getitem__, s)) for s in split]


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of a text column under a SentencePiece model, given as its file's bytes."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(PieceModel.parse(model))
        for texts in batches:
            found: list[int] = []
            for at in range(0, len(texts), _TEXTS_AT_ONCE):
                found += counter.count(texts.iloc[at : at + _TEXTS_AT_ONCE].tolist())
            yield pd.Series(found, dtype="int64")
        del counter
        release()

    return count(text)


def count_document_tokens(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they pass the training context.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(default_model(model_path), "rb") as file:
        model = file.read()
    text = F.coalesce("text", F.lit(""))
    counted = documents(spark, source_dir).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
