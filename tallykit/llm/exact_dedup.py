"""Find texts that are equal but for white space.

A text's fingerprint is the polynomial of its bytes at 256, modulo a prime.
Fingerprints of neighbouring chunks combine: the left one is shifted by the
length of the right one. Texts with equal fingerprints are then compared chunk
by chunk, so a chance collision never merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.common import pick, store

PRIME = 2**64 - 59
WHITE_SPACE = b" \t\n\v\f\r"


def chunk_hash(data: bytes) -> tuple[int, int]:
    """Polynomial hash and length of a chunk."""
    return int.from_bytes(data, "big") % PRIME, len(data)


def combine(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
    """The hash of two neighbouring chunks from their own hashes."""
    return (left[0] * pow(256, right[1], PRIME) + right[0]) % PRIME, left[1] + right[1]


def chunks(data: bytes, size: int) -> Iterator[bytes]:
    for start in range(0, len(data), size):
        yield data[start:start + size]


def fingerprint(data: bytes, chunk_bytes: int = 1 << 16) -> int:
    """Hash of a whole text, composed from its chunks, as a signed 64-bit number."""
    value = reduce(combine, map(chunk_hash, chunks(data, chunk_bytes)), (0, 0))[0]
    return value - 2**64 if value >= 2**63 else value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = 1 << 16) -> DataFrame:
    """One row per document: id, n_points (of the text as it is), fp, n_bytes and sha256 (without white space)."""
    source = pick(docs, id=id_col, text=text_col)
    id_type = source.schema["id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            found = []
            for value in text.cast(pa.binary()):
                bare = value.as_py().translate(None, WHITE_SPACE)
                found.append((fingerprint(bare, chunk_bytes), len(bare), hashlib.sha256(bare).hexdigest()))
            fp, size, sha = zip(*found) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.utf8_length(text).cast(pa.int64()), pa.array(fp, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(sha, pa.string())],
                names=["id", "n_points", "fp", "n_bytes", "sha256"])

    return source.mapInArrow(prints, f"id {id_type}, n_points long, fp long, n_bytes long, sha256 string")


def collisions(docs: DataFrame, prints: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               chunk_bytes: int = 1 << 16) -> DataFrame:
    """Fingerprints (fp, n_bytes) whose texts differ in some chunk; normally none.

    Equal chunks collapse before they are shuffled, so a group of any size
    sends one copy of each chunk per task.
    """
    repeated = prints.groupBy("fp", "n_bytes").agg(F.count("*").alias("rows")).filter("rows > 1 and n_bytes > 0")
    members = prints.join(repeated, ["fp", "n_bytes"], "left_semi").select("id", "fp", "n_bytes").distinct()
    texts = pick(docs, id=id_col, text=text_col).alias("d").join(members.alias("m"), F.expr("d.id <=> m.id")).select("fp", "n_bytes", "text")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp, size, value in zip(*batch.columns):
                bare = (value.as_py() or "").encode().translate(None, WHITE_SPACE)
                # An id that stands on several texts brings them all here.
                if len(bare) == size.as_py() and fingerprint(bare, chunk_bytes) == fp.as_py():
                    each = list(chunks(bare, chunk_bytes))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([fp.as_py()] * len(each), pa.int64()), pa.array([len(bare)] * len(each), pa.int64()),
                         pa.array(range(len(each)), pa.int64()), pa.array(each, pa.binary())],
                        names=["fp", "n_bytes", "chunk", "part"])

    different = texts.mapInArrow(parts, "fp long, n_bytes long, chunk long, part binary").distinct()
    return (different.groupBy("fp", "n_bytes", "chunk").agg(F.count("*").alias("versions")).filter("versions > 1")
            .select("fp", "n_bytes").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     chunk_bytes: int = 1 << 16) -> DataFrame:
    """Group documents whose texts are equal after deleting white space.

    Returns one row per document: id, keep_id, group_size, kept, text_sha256.
    Of equal texts the longest original stays, then the smallest id; a null id
    stays only if the group has no other. Null texts count as empty, and empty
    texts are equal. Rows repeating id and text all get the same answer.
    """
    prints = store(fingerprints(docs, id_col, text_col, chunk_bytes), "fingerprints")
    split = collisions(docs, prints, id_col, text_col, chunk_bytes).withColumn("differ", F.lit(True))
    keyed = prints.join(split, ["fp", "n_bytes"], "left").withColumn(
        "version", F.when(F.col("differ"), F.col("sha256")).otherwise(""))
    groups = keyed.groupBy("fp", "n_bytes", "version").agg(
        F.max(F.struct(F.col("id").isNotNull().alias("known"), "n_points", (-F.col("id")).alias("low"))).alias("best"),
        F.count("*").alias("group_size"))
    return keyed.join(groups, ["fp", "n_bytes", "version"]).select(
        F.col("id").alias(id_col), (-F.col("best.low")).alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(-F.col("best.low")).alias("kept"), F.col("sha256").alias("text_sha256"))
