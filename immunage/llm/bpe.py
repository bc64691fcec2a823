"""Byte-level BPE encoding and decoding over Arrow batches.

Texts are cut where white space follows another character.  No match of the split pattern spans such
a place, so the pieces can be encoded on their own and pieces seen before need no second encoding.
Token ids and the characters that each token covers are stored as packed little-endian 32-bit numbers.  Byte-level vocabularies write each byte
as one printable character; decoding turns token strings back into bytes by the reverse table, so
characters that are split over several tokens come out whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.llm.common import text_slices

#: The characters that Unicode calls white space.
SPACE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Encoded pieces that a worker remembers, and the longest ones it does.
MAX_PIECES, MAX_PIECE_CHARS = 100_000, 40
#: Texts that are encoded at once, and new pieces that are joined for it.
SLICE, TOGETHER = 256, 200


def read_vocabulary(path: str | None = None) -> str:
    """Text of a byte-level tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(vocabulary: str):
    """A tokenizer that takes the strings of special tokens as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.model.ignore_merges = True  # a piece that is a token stays whole
    return tokenizer


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token, by id."""
    bytes_of = character_bytes()
    words = sorted(tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda item: item[1])
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return [w.encode() if w in special else bytes(bytes_of[c] for c in w) for w, _ in words]


class PieceEncoder:
    """Encodes texts piece by piece and remembers short pieces.

    Pieces that aren't used while as many others come in are forgotten.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = load_tokenizer(vocabulary)
        self.sizes = np.array([len(t) for t in token_bytes(self.tokenizer)], np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [PIECE.findall(text) for text in texts]
        if len(self.known) > MAX_PIECES:
            self.known, self.older = {}, self.known
        missing = set().union(*cut) - self.known.keys()
        again = missing & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        fresh = missing - again
        # pieces that follow white space and end before it can be encoded as one text and taken apart again
        inner = [piece for piece in fresh if piece[0] in SPACE and piece[-1] not in SPACE]
        groups = [inner[at:at + TOGETHER] for at in range(0, len(inner), TOGETHER)] + [[p] for p in fresh.difference(inner)]
        for group, found in zip(groups, self.tokenizer.encode_batch(list(map("".join, groups)), add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(piece.encode()) for piece in group])) + 1
            packed, start = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist()):
                self.known[piece] = packed[4 * start:4 * end]
                start = end
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in fresh:
            if len(piece) > MAX_PIECE_CHARS:
                del self.known[piece]
        return out

    def spans(self, text: str, ids: bytes) -> bytes:
        """Packed pairs of 32-bit numbers: the first character of each token and the one after its last.

        Tokens that hold part of a character cover the whole character.
        """
        ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")], dtype=np.int64)
        if len(ends) and ends[-1] == len(text):  # all characters are single bytes
            return np.column_stack([np.r_[0, ends[:-1]], ends]).astype("<i4").tobytes()
        character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # of each byte, from 1
        starts = np.r_[0, ends[:-1]][:len(ends)]
        return np.column_stack([character[starts] - 1, character[ends - 1]]).astype("<i4").tobytes()


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this Python worker, which knows the pieces of its earlier tasks."""
    return PieceEncoder(vocabulary)


@lru_cache(maxsize=1)
def worker_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of each token, read once for all tasks of this Python worker."""
    return token_bytes(load_tokenizer(vocabulary))


def with_tokens(spark: SparkSession, docs: DataFrame, text_col: str = "text", name: str = "tokens",
                vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` in place of the text, for the whole text.

    Its fields are ``n_tokens`` (long), the packed ``ids`` and ``spans``, the packed first and end (exclusive)
    character of each token.  Null texts count as empty and have no tokens.  ``vocabulary`` is the path of a tokenizer
    file.  Another column called ``name`` is replaced.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    kept = [f for f in docs.schema.fields if f.name not in (text_col, name)]
    fields = {"n_tokens": pa.int64(), "ids": pa.binary(), "spans": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0), SLICE):  # small batches, since ids and spans outgrow the texts
                ids = encoder.encode(texts)
                columns = [[len(i) // 4 for i in ids], ids, list(map(encoder.spans, texts, ids))]
                tokens = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, fields.values())], names=list(fields))
                others = batch.slice(at, len(texts)).columns[1:]
                yield pa.RecordBatch.from_arrays([*others, tokens], names=[*[f.name for f in kept], name])
                at += len(texts)

    tokens = T.StructType.fromDDL("n_tokens long, ids binary, spans binary")
    return docs.select(text_col, *[f.name for f in kept]).mapInArrow(run, T.StructType([*kept, T.StructField(name, tokens)]))


def decode_ids(spark: SparkSession, encoded: DataFrame, ids_col: str = "ids", vocabulary: str | None = None,
               name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of the packed ids in column ``name``; null ids give null."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_encoder.cache_clear()  # a worker that encoded before gives its memory back
        tokens = worker_tokens(shared.value)
        for column in columns:
            out = [None if ids is None else b"".join([tokens[i] for i in memoryview(ids).cast("I")])
                   for ids in (row.as_py() for row in column)]
            yield pa.array(out, pa.binary())

    return encoded.withColumn(name, run(F.col(ids_col)))
