"""Pack tokenized documents into training sequences of a fixed length.

Best-fit packing runs as a hierarchy. Every task packs its own share of the
pieces, longest first, each into the fullest sequence with room for it.
Sequences that are nearly full are final. The underfull ones become items of
the next round, dealt over fewer tasks, until one task holds all that is left
or a round no longer joins anything.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.byte_bpe import PATTERN, byte_characters
from tallykit.llm.common import pick, store, strings, tokenizer_file
from tallykit.llm.segments import TextEncoder


# The split pattern overflows the stack of the fast library on runs somewhat longer than this.
_LONG_SPACE = re.compile(r"\s{200000}")


class IdEncoder:
    """Token ids of a text as little-endian 32-bit numbers, with special strings read as special tokens."""

    def __init__(self, content: bytes):
        import tiktoken

        model = json.loads(content)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items()
                 if token not in self.specials}
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.specials)
        self.by_word = TextEncoder(lambda text: array("I", self.ordinary(text)).tobytes())
        self.content = content

    def ordinary(self, text: str) -> list[int]:
        """Ids of a text in which special strings are ordinary text."""
        if len(text) > 200_000 and _LONG_SPACE.search(text):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(self.content.decode())
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.specials):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return self.by_word(text)


@cache
def id_encoder(content: bytes) -> IdEncoder:
    """The encoder for a tokenizer file, kept for all tasks of a Python worker."""
    return IdEncoder(content)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; only the first may be shorter than the capacity."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces that documents are cut into: id, piece, start, length, ids_crc32.

    Each document's ids are followed by ``end_id``, so a null or empty text
    still gives one piece of one token.
    """
    source = pick(docs, id=id_col, text=text_col)
    id_type = source.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(strings(batch.column(1))):
                ids = encode(text) + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append(row)
                    found.append((piece, start, length, zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])))
            piece, start, length, crc = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(pieces, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each item the item that opened its bin, and its offset there."""
    opener, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by what still fits
    some = 0  # bit r is set if room[r] has bins
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            bin_ = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, bin_ = capacity, item
        opener[item], offset[item] = bin_, capacity - left
        room[left - length].append(bin_)
        some |= 1 << (left - length)
    return opener, offset


def pack(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.995,
         items_per_task: int = 50_000) -> DataFrame:
    """Pack items (key long, length long, at most ``capacity``) into bins.

    Returns key, sequence_id and offset: items of a sequence fill it from 0
    without gaps. A bin bears the key of the item that opened it, so keys must
    be unique. Items of full length take no part in the rounds.
    """
    spark = items.sparkSession

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)  # at most about items_per_task rows
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys, lengths = table.column(0).to_numpy(), table.column(1).to_numpy()
        opener, offset = best_fit(lengths, capacity)
        fill = np.bincount(opener, lengths, len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[opener]), pa.array(offset),
                                          pa.array(np.where(opener == np.arange(len(keys)), fill, 0))],
                                         names=["key", "bin", "offset", "fill"])

    whole = items.filter(F.col("length") >= capacity).select("key", F.col("key").alias("bin"), F.lit(0).cast("long").alias("offset"))
    left, rounds, count = items.filter(F.col("length") < capacity), [], None
    while True:
        before, count = count, left.count()
        if count == 0 or count == before:
            break
        tasks = math.ceil(count / items_per_task)
        # A fresh deal each round brings together bins that have not met yet.
        dealt = left.repartition(tasks, F.xxhash64("key", F.lit(len(rounds)))) if tasks > 1 else left.coalesce(1)
        placed = store(dealt.select("key", "length").mapInArrow(local, "key long, bin long, offset long, fill long"), "packing")
        rounds.append(placed)
        if tasks == 1:
            break
        left = placed.filter((F.col("fill") > 0) & (F.col("fill") < int(capacity * nearly_full))).select(
            F.col("key"), F.col("fill").alias("length"))
    if not rounds:
        return whole.select("key", F.col("bin").alias("sequence_id"), "offset")
    found = rounds[0].select("key", "bin", "offset")
    for later in rounds[1:]:
        moved = later.select(F.col("key").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("by"))
        found = found.join(moved, "bin", "left").select(
            "key", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset"))
    return found.unionByName(whole).select("key", F.col("bin").alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: bytes | None = None, capacity: int = 2048,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as pieces placed in sequences of at most ``capacity`` tokens.

    Returns the id column under its own name, piece, start, length, ids_crc32,
    sequence_id and offset. Repeated rows are packed as often as they occur.
    """
    content = tokenizer or tokenizer_file("byte_bpe_50k.json")
    pieces = store(token_pieces(docs, content, capacity, id_col=id_col, text_col=text_col)
                   .withColumn("key", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("key", "length"), capacity)
    return pieces.join(places, "key").select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                                             "sequence_id", "offset")
