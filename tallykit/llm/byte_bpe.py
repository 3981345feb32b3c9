"""Byte-level BPE encoding and decoding with the tokenizers library.

A vocabulary of byte strings with ranks is turned into a model of that library,
in which each byte stands as one printable character. Decoding reverses the
table. Tokens may end inside a character, so bytes are joined before they are
read as text.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallykit.llm.common import pick, strings, tokenizer_file
from tallykit.llm.segments import TextEncoder

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class Codec:
    """Encoder and decoder for a file of base64 tokens with their ranks."""

    def __init__(self, content: bytes):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        shown = byte_characters()
        names = {token: "".join(shown[b] for b in token) for token in ranks}
        # Any two neighbours whose joined bytes are a token may merge, in order of that token's rank.
        merges = [(names[token[:cut]], names[token[cut:]]) for token in sorted(ranks, key=ranks.get)
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        model = models.BPE({names[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.by_word = TextEncoder(self.library)

    def library(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(self.by_word(text), "<i4")

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def offsets(self, ids: list[int]) -> list[int]:
        """Where each token ends, in characters; a split character counts for the token that completes it."""
        begins = (np.frombuffer(self.decode_bytes(ids) + b"\0", np.uint8) & 0xC0) != 0x80
        begun = np.concatenate([[0], np.cumsum(begins)])  # characters begun before each byte
        ends = np.fromiter(accumulate(len(self.bytes_of[i]) for i in ids), np.int64, len(ids))
        return (begun[ends] - ~begins[ends]).tolist()


@cache
def codec(content: bytes) -> Codec:
    """The codec for a vocabulary file, kept for all tasks of a Python worker."""
    return Codec(content)


def encode(docs: DataFrame, vocabulary: bytes | None = None, id_col: str = "doc_id", text_col: str = "text",
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every text: id, ids and, if asked for, ends (where each token ends, in characters) and decoded.

    ``decoded`` holds the bytes that the ids stand for, as :func:`decode` gives
    them, to check the round trip without a second Python worker per task.

    One row per input row; null and empty texts have no tokens. Strings that
    look like special tokens are ordinary text.
    """
    content = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    source = pick(docs, id=id_col, text=text_col)
    id_type = source.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(content)
        for batch in batches:
            found = [coder.encode(text) for text in strings(batch.column(1))]
            columns, names = [batch.column(0), _lists(found, pa.int32())], [id_col, "ids"]
            if offsets:
                columns.append(_lists([np.array(coder.offsets(ids.tolist()), np.int32) for ids in found], pa.int32()))
                names.append("ends")
            if decoded:
                columns.append(pa.array([coder.decode_bytes(ids.tolist()) for ids in found], pa.binary()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(encoded, f"`{id_col}` {id_type}, ids array<int>"
                              + ", ends array<int>" * offsets + ", decoded binary" * decoded)


def decode(encoded: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that the column ``ids`` stands for; null ids stand for none."""
    content = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    at = encoded.columns.index("ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(content)
        for batch in batches:
            texts = [coder.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema + ", decoded binary")


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))
