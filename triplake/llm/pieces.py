"""Encode and decode text with a SentencePiece model on the tokenizers library.

The model file is read directly: its pieces, scores and normaliser settings
are rebuilt as a fast tokenizer with white-space markers and byte fallback.
Stretches of text are encoded when they are first met, compared with the
SentencePiece library's own result, and remembered while texts keep using them.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # stands for a blank inside pieces
NORMAL, USER_DEFINED = 1, 4  # piece types that text can match
UNIGRAM = 1  # model type; 2 is pair merging
CACHED = 400_000  # different stretches kept by a worker, about 200 bytes each


def message_fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            length = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, raw[at:at + length]
            at += length


class PieceModel:
    """A tokenizer rebuilt from the bytes of a SentencePiece model."""

    def __init__(self, raw: bytes):
        import sentencepiece
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        fields = list(message_fields(raw))
        trainer, rules = (dict(message_fields(next((v for n, v in fields if n == k), b""))) for k in (2, 3))
        self.pieces = [(p[1].decode(), struct.unpack("<f", p.get(2, bytes(4)))[0], p.get(3, NORMAL))
                       for p in (dict(message_fields(v)) for n, v in fields if n == 1)]
        unknown, fallback = trainer.get(40, 0), bool(trainer.get(35, 0))
        if trainer.get(3, UNIGRAM) == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=fallback)
        else:
            ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocab=ids, merges=self._merges(ids), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        prefix, squeeze, table = bool(rules.get(3, 1)), bool(rules.get(4, 1)), rules.get(2, b"")
        steps = [normalizers.Precompiled(table)] if table else []
        if squeeze:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if prefix:
            steps.append(normalizers.Prepend(MARK))
        self.whole, self.part = Tokenizer(model), Tokenizer(model)
        self.whole.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        self.part.normalizer = normalizers.Replace(" ", MARK)
        back = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        self.whole.decoder = decoders.Sequence([*back, decoders.Strip(" ", 1, 0)] if prefix else back)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=raw)
        #: No piece continues past a blank, so stretches from blank to blank can be encoded alone.
        self.divisible = prefix and not squeeze and not table and not any(MARK in p.lstrip(MARK) for p, _, _ in self.pieces)
        #: Stretches used since the last change of shift, with their ids as 32-bit integers, and those used before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.inexact: set[str] = set()

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """Pairs of pieces that join into a piece, best score first."""
        pairs = [(-score, ids[p[:i]], ids[p[i:]]) for p, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED)
                 for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
        return [(self.pieces[a][0], self.pieces[b][0]) for _, a, b in sorted(pairs)]

    def _stretches(self, text: str) -> list[str]:
        if not text or not self.divisible:
            return [text]
        return [s[1:] for s in re.findall(" +[^ ]*", " " + text)] if "  " in text or text[0] == " " else text.split(" ")

    def _learn(self, new: list[str]) -> None:
        """Encode new stretches, several at a time, and check them against the reference and by decoding."""
        if self.divisible:
            made = [e.ids for e in self.part.encode_batch_fast([MARK + s for s in new], add_special_tokens=False)]
        else:
            made = [e.ids for e in self.whole.encode_batch_fast(new, add_special_tokens=False)]
        expected = self.reference.encode(new, num_threads=1)
        restored = self.whole.decode_batch(made, skip_special_tokens=False)
        for s, ids, want, back in zip(new, made, expected, restored, strict=True):
            self.known[s] = array("i", ids).tobytes()
            # alone, an empty stretch has no marker for the reference to encode
            if back != s or ids != want and s:
                self.inexact.add(s)

    def packed(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Piece ids of every text as 32-bit integers, and whether all of it equals the reference and decodes to itself."""
        parts = [self._stretches(text) if text else [] for text in texts]
        new = []
        for s in dict.fromkeys(chain.from_iterable(parts)):
            if s not in self.known:
                if s in self.older:
                    self.known[s] = self.older[s]
                else:
                    new.append(s)
        if new:
            self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, p)) for p in parts]
        exact = [self.inexact.isdisjoint(p) for p in parts] if self.inexact else [True] * len(parts)
        if 2 * len(self.known) > CACHED:
            self.older, self.known = self.known, {}
            self.inexact &= self.older.keys()
        return ids, exact

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Like ``packed``, with a list of ids for every text."""
        ids, exact = self.packed(texts)
        return [array("i", i).tolist() for i in ids], exact

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode_batch(ids, skip_special_tokens=False)


_loaded: dict[int, PieceModel] = {}


def _model(raw: bytes) -> PieceModel:
    """This worker's tokenizer for a model, built once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already keep all cores busy
    key = hash(raw)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceModel(raw)
    return _loaded[key]


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the public 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``exact`` for every row of ``docs``.

    ``exact`` says that the ids equal the SentencePiece library's and decode to
    the text. A null text has null ids; an empty one has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = part.column(1).to_pylist()
                ids, exact = pieces.packed([t or "" for t in texts])
                flat = np.frombuffer(b"".join(ids), np.int32)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // flat.itemsize
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens, pa.array(exact)], ["doc_id", "token_ids", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>, exact boolean")


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``token_ids``; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = part.column(1).to_pylist()
                texts = pieces.decode([i or [] for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, their number and whether encoding was exact."""
    return tokenize(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all rows of ``docs``, repeated rows included."""
    return encode_texts(docs, read_model()).select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", "exact")
