"""SentencePiece encoding and decoding on the tokenizers library.

A model file is rebuilt as a tokenizer of the tokenizers library: its
normaliser, the mark that stands for spaces, its scores (as merges for BPE
models, as they are for unigram ones) and the bytes that spell unknown
characters. Batches are encoded by several threads.

Parity with the sentencepiece library is checked as the job runs: all that is
encoded is encoded by both, and a difference fails the job. Where a text falls
apart into segments, each distinct one is compared once, when it is first met.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from lapsewatch.llm.memory import release
from lapsewatch.llm.pieces import BPE, BYTE, CONTROL, SPACE, UNKNOWN, PieceModel, default_model, segments
from lapsewatch.llm.store import documents

# Threads of the tokenizers library in each Python worker. Every thread keeps memory of its own.
THREADS = 2
_CACHED_SEGMENTS = 100_000
_TEXTS_AT_ONCE = 128
_LINES_AT_ONCE = 1_000


def merges_of(model: PieceModel) -> list[tuple[str, str]]:
    """BPE merges in the order the scores imply: best piece first, then the split with the earliest parts."""
    ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k not in (UNKNOWN, CONTROL)}
    order = sorted(ids.values(), key=lambda i: (-model.scores[i], i))
    merges = []
    for piece in (model.pieces[i] for i in order):
        cuts = [(piece[:at], piece[at:]) for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids]
        merges += sorted(cuts, key=lambda pair: (ids[pair[0]], ids[pair[1]]))
    return merges


def rebuild_tokenizer(model: PieceModel) -> Tokenizer:
    """The model as a tokenizer that adds no special tokens and no leading space."""
    unknown = model.kinds.index(UNKNOWN)
    if model.model_type == BPE:
        core = models.BPE(
            {p: i for i, p in enumerate(model.pieces)}, merges_of(model),
            unk_token=model.pieces[unknown], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), unk_id=unknown, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts with a rebuilt tokenizer.

    Raises if the sentencepiece library encodes anything differently.
    """

    def __init__(self, data: bytes, threads: int = THREADS) -> None:
        os.environ["RAYON_NUM_THREADS"] = str(threads)  # read when the process first encodes a batch
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        model = PieceModel.parse(data)
        self.tokenizer = rebuild_tokenizer(model)
        self.by_segment = model.splits_at_words
        self.prefix = SPACE if model.add_dummy_prefix else ""
        self.surface = [
            bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else p.replace(SPACE, " ").encode()
            for p, k in zip(model.pieces, model.kinds)
        ]
        self.cache: dict[str, list[int]] = {}
        self.original = SentencePieceProcessor(model_proto=data)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _compare(self, text: str, ids: list[int]) -> None:
        if self.original.encode(text) != ids:
            raise ValueError(f"the rebuilt tokenizer encodes a text unlike its model: {text[:80]!r}")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one.

        Where no piece crosses from word to word, a batch's distinct segments
        are encoded once and kept; the cache is emptied when full and never
        affects a result.
        """
        if not self.by_segment:
            coded = [i if t else [] for t, i in zip(texts, self._encode([self.prefix + (t or "") for t in texts]))]
            for text, ids in zip(texts, coded):
                self._compare(text or "", ids)
            return [np.array(ids, np.int32) for ids in coded]
        split = [segments(t) for t in texts]
        if len(self.cache) > _CACHED_SEGMENTS:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache, "\n"))
        # Line breaks join nothing, so many segments travel as the lines of one text.
        lines = ["\n".join([*new[i : i + _LINES_AT_ONCE], ""]) for i in range(0, len(new), _LINES_AT_ONCE)]
        (space,), (line_break,), *coded = self._encode([SPACE, "\n", *lines])
        self.cache["\n"] = [line_break]
        for line, ids in zip(lines, coded):
            # The library puts a space before a text; the line break keeps it apart from the first segment.
            self._compare("\n" + line.replace(SPACE, " "), [space, line_break, *ids])
        for i, ids in enumerate(coded):
            start = 0
            for segment in new[i * _LINES_AT_ONCE : (i + 1) * _LINES_AT_ONCE]:
                end = ids.index(line_break, start)
                self.cache[segment], start = ids[start:end], end + 1
        return [np.fromiter(chain.from_iterable(map(self.cache.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that spell no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


def encode_pieces(text: Column, model_path: str | None = None) -> Column:
    """struct(token_ids, round_trip) of a text column.

    ``round_trip`` tells whether decoding the ids gives back the text, a null
    one counting as empty. Raises if the sentencepiece library encodes any text
    differently.
    """
    with open(default_model(model_path), "rb") as file:
        data = file.read()

    # Ids leave the worker with each slice, so it never holds those of a whole batch.
    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(data)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.slice(at, _TEXTS_AT_ONCE).to_pylist()]
                ids = codec.encode(texts)
                same = [codec.decode(i.tolist()) == t for t, i in zip(texts, ids)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same)], ["token_ids", "round_trip"])
        del codec
        release()

    return encode(text)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, source, n_tokens, token_ids, round_trip) of each row."""
    coded = docs.select("doc_id", "source", encode_pieces(F.col("text"), model_path).alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.token_ids").alias("n_tokens"), "coded.token_ids", "coded.round_trip")


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as token ids, ready to be packed into training sequences."""
    return encode_documents(documents(spark, source_dir))
