"""Byte-level BPE encoding and decoding by a sentencepiece model built from a rank file.

A rank file lists byte strings in merge order. The model is serialised straight from it: each byte
string is a piece of characters that stand for its bytes, scored by its negative rank, so that the
best-scored merge is the lowest-ranked one. Normalisation is the identity. Texts are split into
pre-tokens first; each is encoded by itself, and decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokens whose ids a Python worker remembers; beyond this it starts anew.
REMEMBERED = 100_000

# A character for each byte: letters, so that the model neither splits nor changes any.
BYTE_CHARS = "".join(chr(0x4E00 + b) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte string in a rank file on the driver's machine."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the id after the last is 'unknown'."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode("utf-8")) + b"\x15" + struct.pack("<f", score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(p.decode("latin-1").translate(_TO_CHARS), -float(r), normal)
              for p, r in sorted(ranks.items(), key=lambda x: x[1])]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(ranks))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


_TO_CHARS = dict(enumerate(BYTE_CHARS))


class _Encoder(dict):
    """Pre-token to its ids as little-endian 32-bit integers; fills itself in blocks."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.split = regex.compile(SPLIT).findall

    def encode(self, text: str | None) -> bytes:
        tokens = self.split(text or "")
        new = [t for t in set(tokens) if t not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(set(tokens))
        parts = []
        for token in new:
            raw = token.encode("utf-8")
            if (rank := self.ranks.get(raw)) is not None:
                self[token] = struct.pack("<I", rank)
            else:
                parts.append((token, raw.decode("latin-1").translate(_TO_CHARS)))
        if parts:
            for (token, _), ids in zip(parts, self.model.encode([p for _, p in parts], num_threads=1)):
                self[token] = np.asarray(ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, tokens))


@cache
def _encoder(ranks: tuple[bytes, ...]) -> _Encoder:
    return _Encoder({piece: rank for rank, piece in enumerate(ranks)})


def _in_order(ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    return tuple(sorted(ranks, key=ranks.__getitem__))


def encoder(ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from text to ids, packed as little-endian unsigned 32-bit integers.

    Special tokens in a text are ordinary text. A null or empty text has no ids.
    """
    pieces = _in_order(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids = _encoder(pieces).encode
        for texts in batches:
            yield pa.array([to_ids(t.as_py()) for t in texts], pa.binary())

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from packed ids back to the bytes of the text; null ids give no bytes."""
    pieces = _in_order(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(
                [b"".join(map(pieces.__getitem__, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids],
                pa.binary(),
            )

    return decode


def encode_documents(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` of every row of ``docs``.

    ``token_ids`` has the layout of memory-mapped token files. Repeated rows stay repeated, and
    other columns are ignored.
    """
    bound_batches(spark)
    ranks = read_ranks(rank_file)
    encoded = docs.select("doc_id", encoder(ranks)("text").alias("token_ids"))
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        decoder(ranks)("token_ids").alias("decoded"),
    )


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """The token count of every document, with digests of its ids and of the text they decode to.

    The environment variable ``TOKENIZER_DIR`` names the folder of the rank file.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_documents(spark, read_table(spark, base, "documents"), rank_file)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
